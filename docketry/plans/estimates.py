"""Approximate statistics from fixed-size sketches, for case tables too large to shuffle by value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.case_numbers import normalize_case_number
from docketry.functions.cells import to_category, to_number
from docketry.functions.text import trim
from docketry.operators.groups import block_filter_pushdown

RATE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# With 2^14 registers, distinct counts have a standard error of 0.8%.
SKETCH_BITS = 14

COMPANY_WORD = "公司"


def rate_quantiles(cases: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate support rate quantiles per cause, with a relative rank error of at most ``rank_error``."""
    rates = cases.select(
        to_category(F.col("cause")).alias("cause"),
        to_number(F.col("support_rate")).alias("rate"),
    )
    estimates = F.percentile_approx(
        "rate", list(RATE_QUANTILES.values()), int(1 / rank_error)
    )
    cause_stats = rates.groupBy("cause").agg(
        F.count("rate").alias("n_rates"), estimates.alias("estimates")
    )
    quantile_columns = (
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(RATE_QUANTILES)
    )
    return cause_stats.where(F.col("n_rates") > 0).select(
        "cause", "n_rates", *quantile_columns
    )


def daily_sketches(cases: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of case numbers for each export date."""
    sketch = F.hll_sketch_agg(normalize_case_number(F.col("case_no")), SKETCH_BITS)
    return cases.groupBy(F.to_date("exported_at").alias("export_date")).agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )


def collection_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct case counts from ``daily_sketches``, using a window over dates."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("export_date"))
    return sketches.select(
        "export_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("day_cases"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_cases"),
    )


def repeat_plaintiffs(cases: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the companies that filed at least ``min_share`` of all cases with a company plaintiff.

    A frequent-items sketch yields a bounded candidate set with no false negatives. A second scan counts only the
    candidates, so the long tail of rare names is never shuffled.
    """
    titles = cases.where(
        F.col("doc_title").contains(";") & F.col("doc_title").contains(COMPANY_WORD)
    )
    plaintiff = F.col("plaintiff")
    plaintiffs = block_filter_pushdown(
        titles.select(trim(F.substring_index("doc_title", ";", 1)).alias("plaintiff"))
    )
    companies = plaintiffs.where(plaintiff.contains(COMPANY_WORD))
    candidates = companies.freqItems(["plaintiff"], min_share * 0.8).first()[0]
    counts = companies.groupBy(
        F.when(plaintiff.isin(candidates), plaintiff).alias("plaintiff")
    ).agg(F.count("*").alias("n_cases"))
    share = F.col("n_cases") / counts.agg(F.sum("n_cases")).scalar()
    return block_filter_pushdown(counts).where(
        plaintiff.isNotNull() & (share >= min_share)
    )
