"""Keyword search over decisions. Keywords are matched literally, without trimming or case folding."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.text import count_occurrences
from docketry.operators.dictionary import TermFinder
from docketry.operators.groups import lookup
from docketry.schema import TARGET_TERM

# Sentinel epoch days outside the valid date range, for searches with no date range and decisions with a null date.
_NO_DAY, _LAST_DAY = -(2**32), 2**32


@dataclass(frozen=True)
class SearchConfig:
    """Search settings and their defaults. A simple search filters on the keyword only."""

    keyword: str = TARGET_TERM
    simple_search: bool = False
    case_type: str = "民事案件"
    doc_type: str = "判决书"
    date_start: date = date(2000, 1, 1)
    date_end: date = date(2026, 3, 28)


DEFAULT_SEARCH = SearchConfig()


def find(decisions: DataFrame, config: SearchConfig = DEFAULT_SEARCH) -> DataFrame:
    """The decisions that the search finds. All conditions are pushed to the scan."""
    if not config.simple_search:
        decisions = decisions.where(
            (F.col("case_type") == config.case_type)
            & (F.col("doc_type") == config.doc_type)
            & F.col("judge_date").between(config.date_start, config.date_end)
        )
    return decisions.where(F.col("body").contains(config.keyword))


def keyword_hits(decisions: DataFrame, keyword: str = TARGET_TERM) -> DataFrame:
    """Return the decisions that contain the keyword, with its first position and occurrence count."""
    return find(decisions, SearchConfig(keyword, simple_search=True)).select(
        "doc_id",
        F.instr("body", keyword).alias("first_at"),
        count_occurrences(F.col("body"), keyword).alias("n_hits"),
    )


def verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates whose body contains their ``keyword``, with the same metrics as ``keyword_hits``."""
    body, keyword = F.col("body"), F.col("keyword")
    n_hits = (
        (F.octet_length(body) - F.octet_length(F.replace(body, keyword)))
        / F.octet_length(keyword)
    ).cast("int")
    return candidates.where(body.contains(keyword)).select(
        keyword,
        "doc_id",
        "judge_date",
        F.position(keyword, body).alias("first_at"),
        n_hits.alias("n_hits"),
    )


def saved_searches(
    crawls: DataFrame, defaults: SearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return each crawl's search settings, filling nulls with the defaults."""
    return crawls.select(
        "crawl_id",
        *(
            F.coalesce(name, F.lit(value)).alias(name)
            for name, value in asdict(defaults).items()
        )
    )


def build_keyword_finder(searches: DataFrame) -> TermFinder:
    """Build a ``TermFinder`` for the distinct search keywords."""
    return TermFinder(searches.select(F.col("keyword").alias("term")).distinct())


def _search_scope(is_simple: Column) -> Column:
    """Build a join key from a search's non-date filters."""
    return F.struct(
        "keyword", F.when(~is_simple, F.struct("case_type", "doc_type")).alias("types")
    )


def _hits_per_day(searches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return hit counts keyed by scope and judgment day, with the judgment date. Each text is searched once."""
    filter_cols = ("case_type", "doc_type", "judge_date")
    texts = decisions.where(F.col("body").isNotNull()).select(
        "doc_id", *filter_cols, "body"
    )
    hits = (
        build_keyword_finder(searches)
        .find(texts, "body")
        .withColumnRenamed("term", "keyword")
    )
    return (
        hits.groupBy("keyword", *filter_cols)
        .agg(F.count("*").alias("n_hits"))
        .select(
            F.explode(
                F.array(_search_scope(F.lit(True)), _search_scope(F.lit(False)))
            ).alias("scope"),
            F.coalesce(F.unix_date("judge_date"), F.lit(_NO_DAY)).alias("day"),
            "n_hits",
            "judge_date",
        )
    )


def saved_search_hits(
    crawls: DataFrame, decisions: DataFrame, defaults: SearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Return the number of decisions matching each crawl's search, and their latest judgment date.

    Avoids joining searches to decisions: a search's hit count is the running total at its end date minus the running
    total on the day before its start date. Each window partition has at most one row per calendar day.
    """
    searches = saved_searches(crawls, defaults)
    is_simple = F.col("simple_search")
    first_day = F.when(is_simple, _NO_DAY).otherwise(F.unix_date("date_start"))
    last_day = F.when(is_simple, _LAST_DAY).otherwise(F.unix_date("date_end"))
    bounds = searches.select(
        "crawl_id",
        _search_scope(is_simple).alias("scope"),
        F.posexplode(F.array(first_day - 1, last_day)).alias("is_last", "day"),
    )

    daily_hits = _hits_per_day(searches, decisions).unionByName(
        bounds.select("scope", "day"), allowMissingColumns=True
    )
    cumulative_window = Window.partitionBy("scope").orderBy("day")
    running_totals = daily_hits.groupBy("scope", "day").agg(
        F.coalesce(F.sum(F.sum("n_hits")).over(cumulative_window), F.lit(0)).alias(
            "n_so_far"
        ),
        F.max(F.max("judge_date")).over(cumulative_window).alias("latest"),
    )

    is_last = F.col("is_last") == 1
    n_hits = F.sum(F.when(is_last, 1).otherwise(-1) * F.col("n_so_far"))
    return (
        lookup(bounds, running_totals, ["scope", "day"], "inner")
        .groupBy("crawl_id")
        .agg(
            F.greatest(n_hits, F.lit(0)).alias("n_hits"),
            F.when(n_hits > 0, F.max(F.when(is_last, F.col("latest")))).alias(
                "last_judged"
            ),
        )
    )
