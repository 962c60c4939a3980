"""Analysis of how courts treat the target e-signature term and how that relates to case outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.cells import win_score
from docketry.functions.text import (
    empty_to_null,
    occurrence_starts,
    occurrence_window,
    split_at,
    trim,
)
from docketry.operators.quantiles import quantile, rank_values
from docketry.plans.extraction import with_amounts, with_province, with_term_verdict
from docketry.plans.reports import score_aggregates
from docketry.plans.search import DEFAULT_SEARCH, SearchConfig, find
from docketry.schema import BLANK_CATEGORY, TARGET_TERM, YES


def concordance(decisions: DataFrame, term: str = TARGET_TERM) -> DataFrame:
    """Return one row per mention of the term, with its position, surrounding passage and that passage's stance."""
    segments = F.col("stretches")

    def build_mention(start, index):
        passage = occurrence_window(
            segments, term, index + 1, rules.PASSAGE_LENGTH, rules.PASSAGE_BEFORE
        )
        return F.struct(
            (index + 1).alias("mention_no"),
            start.alias("start_at"),
            passage.alias("passage"),
        )

    split_texts = decisions.where(F.col("body").contains(term)).select(
        "doc_id", split_at(F.col("body"), term).alias("stretches")
    )
    mentions = split_texts.select(
        "doc_id",
        F.inline(F.transform(occurrence_starts(segments, term), build_mention)),
    )
    return mentions.withColumn("stance", rules.stance(F.col("passage")))


def efficacy_trend(
    decisions: DataFrame, provinces: DataFrame | None = None, term: str = TARGET_TERM
) -> DataFrame:
    """Count the decisions that mention the term and that uphold it, by judgment year (0 if unknown) and province."""
    judge_year = F.coalesce(F.year("judge_date"), F.lit(0)).alias("judge_year")
    court_counts = (
        with_term_verdict(decisions, term)
        .groupBy(judge_year, "court")
        .agg(
            F.count("*").alias("n_decisions"),
            F.count("passage").alias("n_mentions"),
            F.count_if(F.col("term_efficacy") == YES).alias("n_upheld"),
        )
    )
    return (
        with_province(court_counts, provinces)
        .groupBy(
            "judge_year",
            F.coalesce(empty_to_null("province"), F.lit(BLANK_CATEGORY)).alias(
                "province"
            ),
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_decisions", "n_mentions", "n_upheld")
            )
        )
        .withColumn("upheld_share", F.try_divide("n_upheld", "n_mentions"))
    )


def outcome_study(
    decisions: DataFrame, config: SearchConfig = DEFAULT_SEARCH
) -> DataFrame:
    """Compute the win rate and median support rate of search hits, by cause and whether the keyword was upheld."""
    group_cols = ["cause", "term_efficacy"]
    hits = with_amounts(
        with_term_verdict(find(decisions, config), config.keyword)
    ).select(
        F.coalesce(empty_to_null(trim("cause")), F.lit(BLANK_CATEGORY)).alias("cause"),
        "term_efficacy",
        "support_rate",
        win_score(rules.outcome(F.col("body"))).alias("win_score"),
    )
    counts = hits.groupBy(*group_cols, "support_rate").agg(*score_aggregates())
    return (
        rank_values(counts, group_cols, "support_rate", "n_cases")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_cases").alias("n_decisions"),
            F.sum("n_scored").alias("n_scored"),
            F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("win_rate"),
            quantile("support_rate", 0.5).alias("median_support_rate"),
        )
    )
