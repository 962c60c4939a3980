"""Field corrections and corpus-level estimates based on manual review labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions import rules
from docketry.functions.amounts import amount_text
from docketry.functions.cells import null_if_infinite
from docketry.operators.groups import lookup
from docketry.plans.extraction import with_support_rate
from docketry.plans.review import latest_labels
from docketry.schema import OUTCOMES

# Maps each correctable field to the column holding the id of the applied review.
REVIEW_ID_COLUMNS = {"outcome": "outcome_review_id", "claim_amount": "claim_review_id"}


def _finite_claim_amount() -> Column:
    return null_if_infinite(F.nanvl("claim_amount", F.lit(None)))


def _is_valid_review_value(field: str) -> Column:
    """Check whether a review's value for the field is a valid correction."""
    return F.coalesce(
        (
            F.col(field).isin(*OUTCOMES)
            if field == "outcome"
            else _finite_claim_amount() > 0
        ),
        F.lit(False),
    )


def apply_corrections(fields: DataFrame, reviews: DataFrame) -> DataFrame:
    """Overwrite outcomes and claim amounts with the latest valid review values, and recompute the support rate.

    Adds the applied review ids, a ``disputed`` flag for conflicting valid values, and the original ``extracted`` values.
    """
    aggregates, has_conflict = [], F.lit(False)
    for field, review_id_column in REVIEW_ID_COLUMNS.items():
        latest = F.max(
            F.when(
                _is_valid_review_value(field),
                F.struct("reviewed_at", "review_id", field),
            )
        )
        aggregates += [
            latest["review_id"].alias(review_id_column),
            latest[field].alias(f"reviewed_{field}"),
        ]
        valid_value = F.when(_is_valid_review_value(field), F.col(field))
        has_conflict |= F.min(valid_value) != F.max(valid_value)
    corrections = reviews.groupBy("doc_id").agg(
        *aggregates, has_conflict.alias("disputed")
    )
    updates = {
        field: F.coalesce(f"reviewed_{field}", field) for field in REVIEW_ID_COLUMNS
    }
    merged = fields.join(corrections, "doc_id", "left").withColumns(
        updates | {"extracted": F.struct(*REVIEW_ID_COLUMNS)}
    )
    columns = [*fields.columns, *REVIEW_ID_COLUMNS.values(), "disputed", "extracted"]
    return with_support_rate(merged).select(columns).fillna(False, ["disputed"])


def changed_cells(corrected: DataFrame) -> DataFrame:
    """Return one row per value changed by ``apply_corrections``, with the old and new values as strings."""

    def build_change(field: str) -> Column:
        values = {"old_value": F.col("extracted")[field], "new_value": F.col(field)}
        formatted = (
            (value if field == "outcome" else amount_text(value)).alias(name)
            for name, value in values.items()
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            *formatted,
            F.col(REVIEW_ID_COLUMNS[field]).alias("review_id"),
        )

    return corrected.select(
        "doc_id", F.inline(F.array(*map(build_change, REVIEW_ID_COLUMNS)))
    ).where("old_value != new_value")


def find_invalid_reviews(reviews: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return reviews that reference an unknown decision or contain an invalid value, with all failure ``reasons``."""
    joined = lookup(
        reviews,
        decisions.select("doc_id", F.lit(True).alias("known")),
        ["doc_id"],
        sized_by=reviews,
    )
    failure_conditions = {"unknown_decision": F.isnull("known")}
    failure_conditions |= {
        f"bad_{field}": F.isnotnull(field) & ~_is_valid_review_value(field)
        for field in REVIEW_ID_COLUMNS
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
    )
    return joined.select(*reviews.columns, reasons.alias("reasons")).where(
        F.col("reasons") != ""
    )


def compute_reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Compute Krippendorff's ``alpha`` and counts for both fields, over decisions with at least two ratings.

    Given m ratings where each distinct value occurs c times, m^2 - sum(c^2) ordered pairs disagree, so the pairs
    never need to be generated.
    """
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    values = reviews.select(
        "doc_id",
        "outcome",
        (_finite_claim_amount() + 0.0).cast("string").alias("claim_amount"),
    )
    ratings = values.unpivot(
        "doc_id", list(REVIEW_ID_COLUMNS), "field_name", "value"
    ).dropna(subset="value")
    value_counts = ratings.groupBy("field_name", "doc_id", "value").count()
    count = F.col("count")
    n_ratings = F.sum(count)
    disagreement = F.try_divide(n_ratings**2 - F.sum(count**2), n_ratings - 1)
    decisions = value_counts.groupBy("field_name", "doc_id").agg(
        n_ratings.alias("size"), disagreement.alias("differing")
    )
    pairable = decisions.where("size > 1")

    pooled = lookup(
        value_counts, pairable, ["field_name", "doc_id"], "left_semi"
    ).groupBy("field_name", "value")
    expected = (
        pooled.agg(n_ratings.alias("count"))
        .groupBy("field_name")
        .agg(disagreement.alias("expected"))
    )
    fields = reviews.sparkSession.range(1).select(
        F.explode(F.lit(list(REVIEW_ID_COLUMNS))).alias("field_name")
    )
    combined = fields.unionByName(pairable, allowMissingColumns=True).unionByName(
        expected, allowMissingColumns=True
    )
    return combined.groupBy("field_name").agg(
        F.count("size").alias("n_decisions"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("n_reviews"),
        F.count_if(F.col("differing") == 0).alias("n_unanimous"),
        (1 - F.try_divide(F.sum("differing"), F.max("expected"))).alias("alpha"),
    )


def estimate_outcome_shares(decisions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each outcome's rule-based share and its true share estimated from the labels, with a standard error.

    Labelled decisions are treated as a sample stratified by the matching outcome rule. A rule with no labelled
    decisions is assumed to be correct.
    """
    classified = decisions.select(
        "doc_id", rules.outcome_rule_no(F.col("body")).alias("rule_no")
    )
    labelled = classified.join(
        latest_labels(reviews.where(_is_valid_review_value("outcome")), "outcome"),
        "doc_id",
        "left",
    )
    strata = labelled.groupBy("rule_no").agg(
        F.count("*").cast("double").alias("size"),
        F.count("label").alias("n_labelled"),
        *(F.count_if(F.col("label") == outcome).alias(outcome) for outcome in OUTCOMES),
    )
    size = F.col("size")
    n_labelled = F.col("n_labelled")

    def estimate_share(outcome: str) -> Column:
        rule_indicator = (rules.outcome_of_rule(F.col("rule_no")) == outcome).cast(
            "double"
        )
        share = F.coalesce(F.try_divide(F.col(outcome), n_labelled), rule_indicator)
        variance = F.when(
            n_labelled > 1,
            size * (size - n_labelled) * share * (1 - share) / (n_labelled - 1),
        )
        return F.struct(
            F.lit(outcome).alias("outcome"),
            (F.sum(size * rule_indicator) / F.sum(size)).alias("rule_share"),
            (F.sum(size * share) / F.sum(size)).alias("estimated_share"),
            (F.sqrt(F.sum(variance)) / F.sum(size)).alias("std_error"),
        )

    return strata.agg(F.array(*map(estimate_share, OUTCOMES)).alias("rows")).select(
        F.inline("rows")
    )
