"""Comparisons of causes, provinces, courts and months in the case table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.case_numbers import normalize_case_number
from docketry.functions.cells import (
    to_category,
    claim_segment_no,
    null_if_missing,
    to_days,
    to_money,
    win_score,
)
from docketry.functions.text import trim
from docketry.operators.groups import lookup, top_per_key
from docketry.operators.quantiles import quantile, rank_values
from docketry.plans.cases import latest_exports
from docketry.plans.listing import judgment_dates
from docketry.plans.reports import sum_by_segment, score_aggregates
from docketry.sources.storage import materialize

# Trial attributes analyzed for their association with the outcome.
FACTORS = ("defendant_absent", "term_efficacy", "plaintiff_agent", "public_notice")


def _category_columns(*names: str) -> list[Column]:
    return [to_category(F.col(name)).alias(name) for name in names]


def _win_score_column() -> Column:
    return win_score(F.col("outcome")).alias("win_score")


def cause_province_cube(cases: DataFrame) -> DataFrame:
    """Compute counts and win rates by cause and province, by cause, by province and overall, without deduplication."""
    pair_stats = (
        cases.select(*_category_columns("cause", "province"), _win_score_column())
        .groupBy("cause", "province")
        .agg(*score_aggregates())
    )
    metrics = (
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_cases", "n_scored")
        ),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("win_rate"),
    )
    grain = F.lit(["pair", "cause", "province"])[F.grouping_id().cast("int")]
    grouped = pair_stats.groupingSets(
        [["cause", "province"], ["cause"], ["province"]], "cause", "province"
    )
    # Compute the grand total separately, since a cube returns no total row for an empty table.
    cube = grouped.agg(grain.alias("grain"), *metrics).unionByName(
        pair_stats.agg(F.lit("total").alias("grain"), *metrics),
        allowMissingColumns=True,
    )
    return cube.fillna("").select(
        "grain", "cause", "province", "n_cases", "n_scored", "win_rate"
    )


def top_causes_by_province(cases: DataFrame, limit: int = 10) -> DataFrame:
    """Return each province's most frequent causes and their share of its rows. Ties are broken by cause, ascending."""
    counts = cases.groupBy(*_category_columns("province", "cause")).agg(
        F.count("*").alias("n_cases")
    )
    totals = counts.groupBy("province").agg(F.sum("n_cases").alias("total"))
    top_causes = top_per_key(
        counts, ["province"], [F.desc("n_cases"), "cause"], limit, "rank_no"
    )
    share = (F.col("n_cases") / F.col("total")).alias("share")
    return top_causes.join(totals, "province").select(
        "province", "cause", "rank_no", "n_cases", share
    )


def win_rate_by_factor(cases: DataFrame) -> DataFrame:
    """Compute the win rate for each value of each of the ``FACTORS``, and its ``lift`` over all scored rows."""
    factor_stats = (
        cases.select(*FACTORS, _win_score_column())
        .groupBy(*FACTORS)
        .agg(*score_aggregates())
        .where(F.col("n_scored") > 0)
    )
    win_rate = F.sum("score_sum") / F.sum("n_scored")
    return (
        factor_stats.unpivot(["n_scored", "score_sum"], list(FACTORS), "factor", "cell")
        .groupBy("factor", to_category(trim("cell")).alias("factor_value"))
        .agg(F.sum("n_scored").alias("n_cases"), win_rate.alias("win_rate"))
        .withColumn(
            "lift", F.try_divide("win_rate", factor_stats.agg(win_rate).scalar())
        )
    )


def recovery_by_segment(cases: DataFrame) -> DataFrame:
    """Sum claimed and awarded amounts per claim segment, using each file's latest row if both are positive."""
    amounts = latest_exports(
        cases,
        to_money(F.col("claim_amount")).alias("claimed"),
        to_money(F.col("judgment_amount")).alias("awarded"),
    )
    claimed = F.col("claimed")
    awarded = F.col("awarded")
    segmented = amounts.where((claimed > 0) & (awarded > 0)).withColumn(
        "segment_no", claim_segment_no(claimed)
    )
    totals = sum_by_segment(
        segmented, n_cases=F.lit(1), claimed=claimed, awarded=awarded
    )
    return totals.withColumn("recovery", F.try_divide(awarded, claimed)).drop(
        "segment_no"
    )


def trial_days_by_court(cases: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of trial days per court, from each file's latest row."""
    trials = latest_exports(
        cases,
        null_if_missing(trim("court")).alias("court"),
        to_days(F.col("trial_days")).alias("days"),
    )
    counts = (
        trials.dropna(subset=["court", "days"])
        .groupBy("court", "days")
        .agg(F.count("*").alias("n_cases"))
    )
    return (
        rank_values(counts, ["court"], "days", "n_cases")
        .groupBy("court")
        .agg(
            F.sum("n_cases").alias("n_cases"),
            (
                F.sum(F.col("days").cast("double") * F.col("n_cases"))
                / F.sum("n_cases")
            ).alias("mean_days"),
            quantile("days", 0.5).alias("median_days"),
            quantile("days", 0.9).alias("p90_days"),
        )
    )


def court_win_comparison(cases: DataFrame) -> DataFrame:
    """Compare each court's win rate with its expected rate: the overall per-cause rates weighted by its case mix."""
    scored = latest_exports(
        cases, *_category_columns("court", "cause"), _win_score_column()
    ).where(F.col("win_score").isNotNull())
    court_cause_stats = materialize(
        scored.groupBy("court", "cause").agg(*score_aggregates())
    )
    n_cases = F.sum("n_cases")
    cause_rates = court_cause_stats.groupBy("cause").agg(
        (F.sum("score_sum") / n_cases).alias("cause_rate")
    )
    return (
        lookup(court_cause_stats, cause_rates, ["cause"], "inner")
        .groupBy("court")
        .agg(
            n_cases.alias("n_cases"),
            (F.sum("score_sum") / n_cases).alias("win_rate"),
            (F.sum(F.col("cause_rate") * F.col("n_cases")) / n_cases).alias(
                "expected_rate"
            ),
        )
    )


def monthly_win_trend(cases: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute counts, win rates and a rolling 12-month win rate by judgment month, from each file's latest row.

    The case table has no judgment dates, so they are joined from the listing. The window runs over one row per month.
    """
    latest = latest_exports(
        cases,
        normalize_case_number(F.col("case_no")).alias("case_no"),
        _win_score_column(),
    )
    dated = (
        latest.groupBy("case_no")
        .agg(*score_aggregates())
        .join(judgment_dates(listing), "case_no")
    )
    monthly = dated.groupBy(F.trunc("judge_date", "month").alias("month_start")).agg(
        *(F.sum(name).alias(name) for name in ("n_cases", "n_scored", "score_sum"))
    )
    window_12m = Window.orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    ).rangeBetween(-11, 0)
    return monthly.select(
        "month_start",
        "n_cases",
        "n_scored",
        F.try_divide("score_sum", "n_scored").alias("win_rate"),
        F.try_divide(
            F.sum("score_sum").over(window_12m), F.sum("n_scored").over(window_12m)
        ).alias("win_rate_12m"),
    )
