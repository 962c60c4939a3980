"""Build the eight standard reports on a case table. All rows are counted, including duplicates.

Each report is derived from the case table aggregated by one dimension. All aggregates can be computed in one scan.
Functions that accept ``by`` columns report on each group separately.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.cells import (
    CLAIM_SEGMENTS,
    to_category,
    claim_segment_no,
    to_money,
    to_number,
    win_score,
)
from docketry.operators.groups import lookup, top_per_key
from docketry.operators.ordered import number_rows
from docketry.operators.quantiles import quantile, rank_values
from docketry.sources.storage import materialize

DIMENSIONS = ("cause", "province", "outcome", "segment_no", "support_rate")

# The histogram clips support rates to this range and has at most this many bins.
HISTOGRAM_RANGE, HISTOGRAM_BINS = (0.0, 2.0), 15


def _select_dimensions(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return cases.withColumn("claim", to_money(F.col("claim_amount"))).select(
        *by,
        *(
            to_category(F.col(name)).alias(name)
            for name in ("cause", "province", "outcome")
        ),
        claim_segment_no(F.col("claim")).alias("segment_no"),
        to_number(F.col("support_rate")).alias("support_rate"),
        win_score(F.col("outcome")).alias("win_score"),
    )


def score_aggregates() -> list[Column]:
    """Return the additive aggregates over ``win_score``: ``n_cases``, ``n_scored`` and ``score_sum``."""
    return [
        F.count("*").alias("n_cases"),
        F.count("win_score").alias("n_scored"),
        F.coalesce(F.sum("win_score"), F.lit(0.0)).alias("score_sum"),
    ]


def aggregate_by_dimension(cases: DataFrame, dimension: str) -> DataFrame:
    """Compute ``score_aggregates`` grouped by one of the ``DIMENSIONS``. Missing values are grouped under null."""
    return _select_dimensions(cases).groupBy(dimension).agg(*score_aggregates())


def aggregate_all_dimensions(
    cases: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Compute the ``aggregate_by_dimension`` result for every dimension in a single scan of the case table."""
    grouped = _select_dimensions(cases, by).groupingSets(
        [[*by, name] for name in DIMENSIONS], *by, *DIMENSIONS
    )
    dimension = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in DIMENSIONS)
    )
    aggregates = materialize(
        grouped.agg(dimension.alias("dimension"), *score_aggregates())
    )
    return {
        name: aggregates.where(F.col("dimension") == name).select(
            *by, name, "n_cases", "n_scored", "score_sum"
        )
        for name in DIMENSIONS
    }


def top_counts(
    counts: DataFrame, dimension: str, by: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the most frequent values with their ``rank_no``, breaking ties by ascending value."""
    order_by = (F.desc("n_cases"), dimension)
    counts = counts.select(*by, dimension, "n_cases")
    if by:
        return top_per_key(counts, by, order_by, limit, "rank_no")
    top = counts.orderBy(*order_by).limit(limit)
    ranked = top.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("n_cases"), dimension, "n_cases"))
        ).alias("top")
    )
    return ranked.select(F.posexplode("top")).select(
        f"col.{dimension}", "col.n_cases", (F.col("pos") + 1).alias("rank_no")
    )


def ranked_counts(
    counts: DataFrame, dimension: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return all values with their ``rank_no`` by descending frequency, breaking ties by ascending value."""
    with_sort_key = counts.select(
        *by, dimension, "n_cases", (-F.col("n_cases")).alias("negated")
    )
    ranked = number_rows(with_sort_key, by, ["negated", dimension], "rank_no")
    return ranked.select(*by, dimension, "n_cases", F.col("rank_no").cast("int"))


def with_bar_order(
    counts: DataFrame, dimension: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``bar_no``, the position in a bar chart, ordered by ascending count and then by value."""
    numbered = number_rows(counts, by, ["n_cases", dimension], "bar_no")
    return numbered.select(*counts.columns, F.col("bar_no").cast("int"))


def shares(counts: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each value's percentage of all cases, rounded half up to one decimal place."""
    totals = counts.groupBy(*by).agg(F.sum("n_cases").alias("total"))
    counts = (
        lookup(counts, totals, by, "inner")
        if by
        else counts.withColumn("total", totals.scalar())
    )
    per_mille = F.expr("(n_cases * 2000 + total) div (total * 2)")
    return counts.select(*by, dimension, "n_cases", (per_mille / 10).alias("share_pct"))


def sum_by_segment(
    df: DataFrame, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Sum each measure by ``segment_no``, returning a row for every claim segment, including empty ones."""

    def aggregate_segment(segment_no: int, label: str) -> Column:
        in_segment = F.col("segment_no") == segment_no
        sums = (
            F.coalesce(F.sum(F.when(in_segment, value)), F.lit(0)).alias(name)
            for name, value in measures.items()
        )
        return F.struct(
            F.lit(segment_no).alias("segment_no"), F.lit(label).alias("segment"), *sums
        )

    segments = F.array(
        *(
            aggregate_segment(segment_no, label)
            for segment_no, label in enumerate(CLAIM_SEGMENTS, start=1)
        )
    )
    return df.groupBy(*by).agg(segments.alias("bands")).select(*by, F.inline("bands"))


def segment_counts(
    counts: DataFrame, dimension: str = "segment_no", by: Sequence[str] = ()
) -> DataFrame:
    """Count the cases in each claim segment."""
    return sum_by_segment(
        counts.withColumnRenamed(dimension, "segment_no"), by, n_cases=F.col("n_cases")
    )


def win_rates(counts: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Count cases with a definite outcome per value and average their win score, rounded half even to four decimals."""
    mean = F.col("score_sum") / F.col("n_scored")
    return counts.where(F.col("n_scored") > 0).select(
        *by,
        dimension,
        F.col("n_scored").alias("n_cases"),
        (F.rint(mean * 10_000) / 10_000).alias("win_rate"),
    )


def summary(counts: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, exact median, minimum and maximum of a numeric dimension as five labelled rows."""
    value = F.col(dimension)
    n_cases = F.when(F.col(dimension).isNotNull(), F.col("n_cases"))
    metrics = {
        "有效条数": F.coalesce(F.sum(n_cases), F.lit(0)).cast("double"),
        "均值": F.sum(value * n_cases) / F.sum(n_cases),
        "中位数": quantile(dimension, 0.5),
        "最小": F.min(value),
        "最大": F.max(value),
    }
    rows = F.array(
        *(
            F.struct(F.lit(name).alias("metric"), expr.alias("figure"))
            for name, expr in metrics.items()
        )
    )
    ranked = rank_values(
        counts.select(*by, dimension, "n_cases"), by, dimension, "n_cases"
    )
    return ranked.groupBy(*by).agg(rows.alias("rows")).select(*by, F.inline("rows"))


def _bin_edges(min_value: Column, max_value: Column, n_bins: Column) -> Column:
    margin = F.when(min_value == max_value, 0.5).otherwise(0.0)
    low, high = min_value - margin, max_value + margin
    lower_edges = F.transform(
        F.sequence(F.lit(0), n_bins - 1), lambda i: low + i * ((high - low) / n_bins)
    )
    return F.array_append(lower_edges, high)


def histogram(counts: DataFrame, dimension: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the clipped values in equal-width bins.

    The last bin includes its upper edge. Fewer than two observations produce no bins.
    """
    low, high = HISTOGRAM_RANGE
    clipped_value = F.least(F.greatest(dimension, F.lit(low)), F.lit(high)).alias(
        "value"
    )
    values = counts.where(F.isnotnull(dimension)).select(*by, clipped_value, "n_cases")
    bounds = values.groupBy(*by).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.least(F.coalesce(F.sum("n_cases"), F.lit(0)), F.lit(HISTOGRAM_BINS)).alias(
            "n_bins"
        ),
    )
    group_edges = bounds.where("n_bins > 1").select(
        *by, _bin_edges(*map(F.col, bounds.columns[-3:])).alias("edges")
    )
    with_edges = (
        lookup(values, group_edges, by, "inner")
        if by
        else values.withColumn("edges", group_edges.scalar())
    )

    edges = F.col("edges")
    n_bins = F.array_size("edges") - 1
    bin_no = F.least(
        F.array_size(F.filter(edges, lambda edge: edge <= F.col("value"))), n_bins
    )
    bin_weights = (
        F.when(F.col("bin_no") == i + 1, F.col("n_cases")).otherwise(0)
        for i in range(HISTOGRAM_BINS)
    )
    bin_counts = (
        with_edges.withColumn("bin_no", bin_no)
        .groupBy(*by, edges)
        .agg(F.array(*map(F.sum, bin_weights)).alias("sizes"))
    )
    return bin_counts.select(
        *by, edges, F.posexplode(F.slice("sizes", 1, n_bins)).alias("place", "n_cases")
    ).select(
        *by,
        (F.col("place") + 1).alias("bin_no"),
        edges[F.col("place")].alias("lower_edge"),
        edges[F.col("place") + 1].alias("upper_edge"),
        "n_cases",
    )


class ReportSpec(NamedTuple):
    """A report's dimension, transformation of the aggregated counts, SQL sort order, headers and overview columns."""

    dimension: str
    derive: Callable[..., DataFrame]
    order: tuple[str, ...]
    headers: Mapping[str, str]
    label: str
    figure: str | None = None


_COUNT_HEADERS = {
    "cause": "案由",
    "province": "所在省份",
    "outcome": "是否胜诉",
    "n_cases": "件数",
}
_WIN_RATE_HEADERS = _COUNT_HEADERS | {"n_cases": "条数", "win_rate": "胜诉率均值"}
_SUMMARY_HEADERS = {"metric": "指标", "figure": "值"}
_METRIC_ORDER = ("find_in_set(metric, '有效条数,均值,中位数,最小,最大')",)

REPORTS = {
    "cause_top10": ReportSpec(
        "cause", top_counts, ("rank_no",), _COUNT_HEADERS, "cause"
    ),
    "province_counts": ReportSpec(
        "province", ranked_counts, ("rank_no",), _COUNT_HEADERS, "province"
    ),
    "claim_segments": ReportSpec(
        "segment_no", segment_counts, ("segment_no",), _COUNT_HEADERS, "segment"
    ),
    "outcome_share": ReportSpec(
        "outcome",
        shares,
        ("-n_cases", "outcome"),
        _COUNT_HEADERS,
        "outcome",
        "share_pct",
    ),
    "win_rate_by_cause": ReportSpec(
        "cause", win_rates, ("cause",), _WIN_RATE_HEADERS, "cause", "win_rate"
    ),
    "win_rate_by_province": ReportSpec(
        "province", win_rates, ("province",), _WIN_RATE_HEADERS, "province", "win_rate"
    ),
    "support_rate_summary": ReportSpec(
        "support_rate", summary, _METRIC_ORDER, _SUMMARY_HEADERS, "metric", "figure"
    ),
    "support_rate_histogram": ReportSpec(
        "support_rate", histogram, ("bin_no",), _COUNT_HEADERS, "bin_no", "lower_edge"
    ),
}

# Reports rendered as horizontal bar charts.
BAR_CHARTS = ("cause_top10", "province_counts")


def build_report(cases: DataFrame, name: str) -> DataFrame:
    """Build one of the ``REPORTS``, reading only the columns it needs."""
    report = REPORTS[name]
    return report.derive(
        aggregate_by_dimension(cases, report.dimension), report.dimension
    )


def to_overview_rows(
    name: str, report_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Convert a report to the overview schema ``(report, label, n_cases, figure)``, plus ``bar_no`` if present."""
    report = REPORTS[name]
    return report_df.select(
        *by,
        F.lit(name).alias("report"),
        F.col(report.label).cast("string").alias("label"),
        (F.col("n_cases") if "n_cases" in report_df.columns else F.lit(None))
        .cast("long")
        .alias("n_cases"),
        (F.col(report.figure) if report.figure else F.lit(None))
        .cast("double")
        .alias("figure"),
        *({"bar_no"} & set(report_df.columns)),
    )
