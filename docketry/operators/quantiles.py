"""Exact quantiles that, unlike ``percentile`` and ``median``, never buffer a group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.ordered import OrderedGroups, group_sum, sum_before


def rank_values(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts ``quantile`` needs to a frequency table with one row per group and value.

    Rows with a null value are kept for other aggregates but excluded from the quantiles.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col(count_col)).otherwise(0)
    return (
        OrderedGroups.of(counts, keys, [value_col])
        .measure(_below=sum_before(weight), _total=group_sum(weight))
        .rows()
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate ``rank_values`` output to the value at position ``probability * (n - 1)``, interpolating linearly."""
    position = (F.col("_total") - 1) * probability
    lower = F.max(F.when(F.col("_below") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("_below") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
