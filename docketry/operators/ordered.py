"""Row numbers, running sums and lag/lead values within groups of any size.

A window function sorts each group in one task, so only small groups are handled that way. Large groups are
range-partitioned into slices; each is windowed separately and then adjusted with a one-row summary of the other slices.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docketry.operators.groups import KEY_HASH, find_skewed_key_hashes
from docketry.session import limit
from docketry.sources.storage import materialize

_GROUP, _SLICE = "_group", "_slice"


class WindowMeasure(NamedTuple):
    """A window calculation over an ordered group, with the functions that merge its per-slice results."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowMeasure:
    """Build a running sum over the group's preceding rows; 0 for the first row."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    return WindowMeasure(
        value, apply_window, lambda column, _: F.sum(column), operator.add
    )


def group_sum(value: Column) -> WindowMeasure:
    """Build a sum over all rows in the group."""

    def apply_window(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return WindowMeasure(
        value,
        apply_window,
        lambda column, _: F.sum(column),
        lambda _, group_total: group_total,
    )


def previous_value(value: Column) -> WindowMeasure:
    """Build a lag measure: the previous row's value, or null for the first row. ``value`` must not be null."""
    return WindowMeasure(
        value, lambda column, window: F.lag(column).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> WindowMeasure:
    """Build a lead measure: the next row's value, or null for the last row. ``value`` must not be null."""
    return WindowMeasure(
        value, lambda column, window: F.lead(column).over(window), F.min_by, F.coalesce
    )


def _split_by_size(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | None
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split the rows into (small groups, large groups). Either is None if it is known to be empty."""
    if sized_by is None:
        rows = sized_by = materialize(rows)
        if rows.count() <= limit(rows.sparkSession, "spark.docketry.maxGroupRows"):
            return rows, None
    if not keys:
        return None, rows
    if skewed_hashes := find_skewed_key_hashes(sized_by, keys):
        is_large = F.col(KEY_HASH).isin(skewed_hashes)
        return rows.where(~is_large), rows.where(is_large)
    return rows, None


def _group_window(order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(KEY_HASH, _GROUP).orderBy(*order)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a sort key that is unique within each group."""

    order: Sequence[str]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> Self:
        """Group the rows by ``keys`` (a single group if empty), sorted ascending by ``order``.

        ``sized_by`` is a DataFrame that is cheap to scan and has at least as many rows per key. Without one, the rows
        are materialized so that sizing the groups does not compute them twice. With ``drop_copies``, rows that tie
        on ``order`` are assumed identical and deduplicated; for small groups this needs no extra shuffle.
        """
        group_cols = keys or [F.lit(0)]
        rows = rows.withColumns(
            {_GROUP: F.struct(*group_cols), KEY_HASH: F.xxhash64(*group_cols)}
        )
        small, large = _split_by_size(rows, keys, sized_by)
        if small is not None and drop_copies:
            sort_key = F.struct(*order)
            is_duplicate = sort_key.eqNullSafe(
                F.lag(sort_key).over(_group_window(order))
            )
            small = (
                small.withColumn("_is_copy", is_duplicate)
                .where(~F.col("_is_copy"))
                .drop("_is_copy")
            )
        if large is None:
            return cls(order, small, None)
        partitioned = (large.distinct() if drop_copies else large).repartitionByRange(
            KEY_HASH, *order
        )
        # Range boundaries are sampled and may change on recomputation, so materialize the slices before reuse.
        return cls(
            order,
            small,
            materialize(partitioned.withColumn(_SLICE, F.spark_partition_id())),
        )

    def measure(self, **measures: WindowMeasure) -> Self:
        """Add one column per measure."""

        def measure_whole(rows: DataFrame) -> DataFrame:
            window = _group_window(self.order)
            return rows.withColumns(
                {name: m.over(m.value, window) for name, m in measures.items()}
            )

        def measure_sliced(rows: DataFrame) -> DataFrame:
            within_slice = Window.partitionBy(_GROUP, _SLICE).orderBy(*self.order)
            across_slices = Window.partitionBy(_GROUP).orderBy(_SLICE)
            summaries = rows.groupBy(_GROUP, _SLICE).agg(
                *(
                    m.summarize(m.value, F.struct(*self.order)).alias(name)
                    for name, m in measures.items()
                )
            )
            adjustment = F.struct(
                *(
                    m.over(F.col(name), across_slices).alias(name)
                    for name, m in measures.items()
                )
            )
            # Small enough to broadcast: at most one row per shuffle partition plus one per sliced group.
            slice_adjustments = F.broadcast(
                summaries.select(_GROUP, _SLICE, adjustment.alias("_carried"))
            )
            columns = {
                name: m.combine(m.over(m.value, within_slice), F.col("_carried")[name])
                for name, m in measures.items()
            }
            return (
                rows.join(slice_adjustments, [_GROUP, _SLICE])
                .withColumns(columns)
                .drop("_carried")
            )

        return self._map(measure_whole, measure_sliced)

    def where(self, condition: Column) -> Self:
        """Filter the rows by ``condition``; subsequent measures use only the remaining rows."""
        return self._map(
            lambda rows: rows.where(condition), lambda rows: rows.where(condition)
        )

    def rows(self) -> DataFrame:
        """Return all rows with the measures added so far."""
        dfs = [
            df.drop(KEY_HASH, _GROUP, _SLICE)
            for df in (self.whole, self.sliced)
            if df is not None
        ]
        return reduce(DataFrame.unionByName, dfs)

    def _map(self, transform_whole: Callable, transform_sliced: Callable) -> Self:
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    **options,
) -> DataFrame:
    """Number each group's rows consecutively from 1. ``options`` are passed to ``OrderedGroups.of``."""
    numbered = (
        OrderedGroups.of(rows, keys, order, **options)
        .measure(**{output_col: sum_before(F.lit(1))})
        .rows()
    )
    return numbered.withColumn(output_col, F.col(output_col) + 1)
