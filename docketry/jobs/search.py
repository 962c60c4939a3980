"""Jobs that search the collection for decisions to analyze and maintain the search index."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.jobs.common import JobResult, publish_table
from docketry.plans.search import DEFAULT_SEARCH, SearchConfig, find, verify_candidates
from docketry.sources.search_index import SearchIndex
from docketry.sources.storage import require_path
from docketry.sources.tables import read_table


def _build_keyword_df(spark: SparkSession, keywords: Sequence[str]) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.lit(list(keywords)).cast("array<string>")).alias("keyword")
    )


def _load_search_candidates(
    spark: SparkSession, decisions: str, config: SearchConfig
) -> DataFrame:
    """Load all decisions from a table, or only the candidate matches from a search index."""
    index = SearchIndex(spark, decisions)
    if not index.exists():
        return read_table(spark, decisions, "decision_texts")
    if not config.keyword:
        return index.decisions()
    date_range = () if config.simple_search else (config.date_start, config.date_end)
    return index.candidates(
        _build_keyword_df(spark, [config.keyword]), *date_range
    ).drop("keyword")


def search_decisions(
    spark: SparkSession,
    decisions: str,
    output: str,
    *,
    keyword: str = DEFAULT_SEARCH.keyword,
    simple_search: bool = DEFAULT_SEARCH.simple_search,
    case_type: str = DEFAULT_SEARCH.case_type,
    doc_type: str = DEFAULT_SEARCH.doc_type,
    date_start: date = DEFAULT_SEARCH.date_start,
    date_end: date = DEFAULT_SEARCH.date_end,
) -> JobResult:
    """Write the decisions matching a search to a separate table for downstream jobs.

    ``decisions`` is a decision table or a search index, which returns the same rows without a full scan. A simple
    search filters by keyword only. The judgment date range is inclusive at both ends.
    """
    config = SearchConfig(
        keyword, simple_search, case_type, doc_type, date_start, date_end
    )
    return publish_table(
        find(_load_search_candidates(spark, decisions, config), config), output
    )


def build_search_index(
    spark: SparkSession,
    decisions: str,
    index: str,
    *,
    published_before: date | None = None,
) -> JobResult:
    """Index decisions for keyword and date range searches, overwriting the existing index contents.

    ``decisions`` may be the index itself, which compacts its incremental additions into one.
    """
    texts_df = _load_search_candidates(spark, decisions, SearchConfig(keyword=""))
    if published_before:
        texts_df = texts_df.where(F.col("published_at") < published_before)
    indexed_df = SearchIndex(spark, index).build(texts_df)
    return JobResult(indexed_df, {"n_indexed": indexed_df.count()})


def extend_search_index(
    spark: SparkSession,
    decisions: str,
    index: str,
    *,
    published_from: date | None = None,
) -> JobResult:
    """Add missing decisions to a search index. Searches see the previous version until the update completes."""
    texts_df = read_table(spark, decisions, "decision_texts")
    if published_from:
        texts_df = texts_df.where(F.col("published_at") >= published_from)
    indexed_df = SearchIndex(spark, index).add(texts_df)
    return JobResult(indexed_df, {"n_indexed": indexed_df.count()})


def withdraw_decisions(spark: SparkSession, withdrawn: str, index: str) -> JobResult:
    """Remove decisions that a court has withdrawn or corrected from a search index, without reindexing the rest.

    ``withdrawn`` is a Parquet table with a ``doc_id`` column; IDs not in the index are ignored. A removed decision is
    added back if the index is extended from a table that contains its original or corrected text.
    """
    require_path(spark, withdrawn, "table of withdrawn decisions")
    removed_df = SearchIndex(spark, index).withdraw(spark.read.parquet(withdrawn))
    return JobResult(removed_df, {"n_withdrawn": removed_df.count()})


def search_keywords(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    keywords: Sequence[str] = (),
    keyword_table: str | None = None,
    date_start: date | None = None,
    date_end: date | None = None,
) -> JobResult:
    """Search an index for keywords and write the first match position and match count per keyword and decision.

    Keywords are literal text, passed directly or in the ``keyword`` column of a Parquet table. The judgment date range
    is inclusive at both ends; a decision without a date matches only if neither bound is set.
    """
    if not (keywords or keyword_table):
        raise InvalidConfigError("Give keywords or a keyword_table.")
    keywords_df = _build_keyword_df(spark, keywords)
    if keyword_table:
        require_path(spark, keyword_table, "table of keywords")
        keywords_df = keywords_df.union(
            spark.read.parquet(keyword_table).select("keyword")
        )
    return publish_table(
        verify_candidates(
            SearchIndex(spark, index).candidates(keywords_df, date_start, date_end)
        ),
        output,
    )
