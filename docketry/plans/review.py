"""Select records for manual review and evaluate the extraction rules against manual labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.amounts import amount_after_keyword, keyword_before_amount
from docketry.functions.cells import WIN_SCORES, to_category, to_money, to_number
from docketry.functions.text import HAN, character_ngrams, trim
from docketry.operators.groups import (
    block_filter_pushdown,
    last_per_key,
    lookup,
    top_per_key,
)
from docketry.plans.cases import latest_exports
from docketry.plans.exporting import parse_failed
from docketry.schema import BLANK_CATEGORY, LOST, UNDETERMINED
from docketry.sources.storage import materialize

# Two amounts are considered equal if they differ by less than half a fen (0.005 yuan).
AMOUNT_TOLERANCE = 0.005


def latest_labels(reviews: DataFrame, column: str) -> DataFrame:
    """Return the latest non-null review value of ``column`` for each decision as ``label``."""
    labelled = reviews.where(F.col(column).isNotNull())
    return labelled.groupBy("doc_id").agg(
        F.max_by(column, F.struct("reviewed_at", "review_id")).alias("label")
    )


def find_suspect_parses(preview: DataFrame) -> DataFrame:
    """Return files whose latest parse fails a quality check, with all ``reasons`` and a snippet to verify the claim."""
    rate = to_number(F.col("support_rate"))
    snippet = F.col("raw_amount_snippet")
    quality_checks = {
        "parse_error": parse_failed(),
        "rate_above_one": rate > 1,
        "lost_but_awarded": (trim("outcome") == LOST) & (rate >= 0.5),
        "wan_unit": snippet.contains("万元"),
        "claim_unread": snippet.contains("元")
        & to_money(F.col("claim_amount")).isNull(),
    }
    reasons = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in quality_checks.items())
    ).alias("reasons")
    checked = preview.select("source_file", "case_no", reasons, snippet, "parsed_at")
    return (
        last_per_key(checked, ["source_file"], ["parsed_at"])
        .where(F.col("reasons") != "")
        .drop("parsed_at")
    )


def stratified_sample(cases: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Sample current rows per province and outcome, weighting each by the number of files it represents.

    Files are selected by the hash of their name, so the sample is deterministic.
    """
    strata_columns = ["province", "outcome"]
    files = materialize(
        latest_exports(
            cases, *(to_category(F.col(name)).alias(name) for name in strata_columns)
        ).drop("exported_at")
    )
    weights = files.groupBy(*strata_columns).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(per_stratum))).alias("weight")
    )
    sampled = top_per_key(
        files.withColumn("lot", F.sha2("source_file", 256)),
        strata_columns,
        ["lot"],
        per_stratum,
        "draw_no",
    )
    return sampled.join(weights, strata_columns).select(
        "source_file", *strata_columns, "draw_no", "weight"
    )


def rule_confusion_matrix(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distribution of manual labels among the decisions classified by each outcome rule."""
    predictions = decisions.select(
        "doc_id", rules.outcome_rule_no(F.col("body")).alias("rule_no")
    )
    labelled = predictions.join(latest_labels(reviews, "outcome"), "doc_id")
    counts = materialize(
        labelled.groupBy("rule_no", "label").agg(F.count("*").alias("n_decisions"))
    )
    totals = counts.groupBy("rule_no").agg(F.sum("n_decisions").alias("total"))
    return lookup(counts, totals, ["rule_no"], "inner").select(
        "rule_no",
        F.col("label").alias("reviewed_outcome"),
        rules.outcome_of_rule(F.col("rule_no")).alias("rule_outcome"),
        "n_decisions",
        (F.col("n_decisions") / F.col("total")).alias("share"),
    )


def claim_rule_accuracy(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count how often the extracted amount is equal to, below or above the manual label, per claim keyword.

    Decisions with no extracted amount are grouped under the blank category.
    """
    body = F.col("body")
    amount_error = F.col("found") - F.col("label")
    keyword = F.coalesce(
        keyword_before_amount(body, rules.CLAIM_WINDOWS), F.lit(BLANK_CATEGORY)
    )
    predictions = decisions.select(
        "doc_id", keyword.alias("keyword"), rules.claim_amount(body).alias("found")
    )
    counts = (
        predictions.join(latest_labels(reviews, "claim_amount"), "doc_id")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_decisions"),
            F.count_if(F.abs(amount_error) < AMOUNT_TOLERANCE).alias("n_right"),
            F.count_if(amount_error <= -AMOUNT_TOLERANCE).alias("n_too_low"),
            F.count_if(amount_error >= AMOUNT_TOLERANCE).alias("n_too_high"),
        )
    )
    return counts.withColumn("accuracy", F.col("n_right") / F.col("n_decisions"))


def claim_unit_audit(decisions: DataFrame) -> DataFrame:
    """Find decisions whose claim amount would change if the rule parsed amounts in units of 10,000 yuan."""
    body = F.col("body")
    rule_amount = F.col("rule_amount")
    unit_amount = F.col("unit_amount")
    amounts = decisions.where(body.contains("万元")).select(
        "doc_id",
        rules.claim_amount(body).alias("rule_amount"),
        amount_after_keyword(body, rules.CLAIM_WINDOWS, with_unit=True).alias(
            "unit_amount"
        ),
    )
    return block_filter_pushdown(amounts).where(
        unit_amount.isNotNull()
        & (
            rule_amount.isNull()
            | (F.abs(unit_amount - rule_amount) >= AMOUNT_TOLERANCE)
        )
    )


def phrase_candidates(
    decisions: DataFrame,
    reviews: DataFrame,
    ngram_size: int = 4,
    min_support: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Find character n-grams that predict an outcome among labelled decisions that the rules leave undetermined."""
    undetermined = decisions.select("doc_id", "body").where(
        rules.outcome(F.col("body")) == UNDETERMINED
    )
    labelled = undetermined.join(latest_labels(reviews, "outcome"), "doc_id")
    phrases = labelled.select(
        "label",
        F.explode(F.array_distinct(character_ngrams("body", ngram_size, HAN))).alias(
            "phrase"
        ),
    )
    outcome_counts = (
        F.struct(
            F.count_if(F.col("label") == name).alias("n_agree"),
            F.lit(name).alias("outcome"),
        )
        for name in WIN_SCORES
    )
    phrase_stats = phrases.groupBy("phrase").agg(
        F.count("*").alias("n_decisions"), F.greatest(*outcome_counts).alias("best")
    )
    n_agree = F.col("n_agree")
    return phrase_stats.select(
        "phrase", "best.outcome", "n_decisions", "best.n_agree"
    ).where(
        (n_agree >= min_support) & (n_agree / F.col("n_decisions") >= min_confidence)
    )
