"""Apply k-anonymity to the case table before release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.cells import (
    CLAIM_SEGMENTS,
    to_category,
    claim_segment_no,
    to_money,
)
from docketry.functions.text import trim
from docketry.operators.groups import lookup
from docketry.plans.cases import VALID_LABELS, current_cases
from docketry.schema import BLANK_CATEGORY
from docketry.session import limit
from docketry.sources.storage import materialize, materialize_with_metrics

# Quasi-identifiers that an outsider may know, and the ones suppressed at levels 1 and 2 respectively.
KNOWN_TRAITS = ["cause", "province", "segment"]
HIDDEN_IN_TURN = ("province", "cause")

_LABEL_FIELDS = ("outcome", "term_efficacy")


def _normalize_label(field: str) -> Column:
    return (
        F.when(trim(field).isin(*VALID_LABELS[field]), trim(field))
        .otherwise(BLANK_CATEGORY)
        .alias(field)
    )


def _explode_counts(row_counts: DataFrame, n_cases: int) -> DataFrame:
    """Repeat each row ``count`` times, using enough partitions for ``n_cases`` rows and splitting large counts."""
    max_rows = limit(row_counts.sparkSession, "spark.docketry.maxGroupRows")
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", F.lit(max_rows)))
    )
    copy_indices = F.sequence("first", F.least(F.col("first") + max_rows - 1, "count"))
    rows = chunks.repartition(n_cases // max_rows + 1).withColumn(
        "copy", F.explode(copy_indices)
    )
    return rows.drop("count", "first", "copy")


def anonymize_cases(cases: DataFrame, k: int = 5) -> DataFrame:
    """Return current cases without names or exact amounts, with the suppression ``level`` that achieves k-anonymity.

    Cases in groups smaller than ``k`` have their province and then their cause suppressed, and are regrouped among
    themselves at each level. The level is null for cases that must still be withheld. Identical rows are aggregated
    into one row with a count and evaluated once.
    """
    segment = F.get(
        F.lit(list(CLAIM_SEGMENTS)),
        claim_segment_no(to_money(F.col("claim_amount"))) - 1,
    )
    generalized = materialize(
        current_cases(
            cases, ["cause", "province", "claim_amount", *_LABEL_FIELDS]
        ).select(
            *(to_category(F.col(name)).alias(name) for name in ("cause", "province")),
            F.coalesce(segment, F.lit(BLANK_CATEGORY)).alias("segment"),
            *map(_normalize_label, _LABEL_FIELDS),
        )
    )
    row_counts, metrics = materialize_with_metrics(
        generalized.groupBy(generalized.columns).count(), n_cases=F.sum("count")
    )
    # Use a sort-merge join: cause and province are free text, so tables keyed by them may be too large to broadcast.
    row_counts = row_counts.hint("merge")
    group_sizes = row_counts.groupBy(KNOWN_TRAITS).agg(F.sum("count").alias("size"))
    group_levels = group_sizes.select(
        *KNOWN_TRAITS, F.when(F.col("size") >= k, 0).alias("level")
    )
    for level in range(1, len(HIDDEN_IN_TURN) + 1):
        retained_columns = [
            name for name in KNOWN_TRAITS if name not in HIDDEN_IN_TURN[:level]
        ]
        group_sizes = (
            group_sizes.where(F.col("size") < k)
            .groupBy(retained_columns)
            .agg(F.sum("size").alias("size"))
        )
        min_level = F.coalesce("level", F.when(F.col("size") >= k, level))
        group_levels = (
            lookup(group_levels, group_sizes, retained_columns)
            .withColumn("level", min_level)
            .drop("size")
        )
    masked_columns = {
        name: F.when(F.col("level") <= max_level, F.col(name))
        for max_level, name in enumerate(HIDDEN_IN_TURN)
    }
    anonymized = lookup(row_counts, group_levels, KNOWN_TRAITS, "inner").withColumns(
        masked_columns
    )
    return _explode_counts(anonymized, metrics["n_cases"] or 0).select(
        *generalized.columns, "level"
    )
