"""Case table statistics: standard reports, comparisons and estimates."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.analysis import analyze_cases
from docketry.jobs.case_table import track_growth
from docketry.plans import comparisons, estimates
from docketry.plans.reports import build_report
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, table_path


def _load_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "case_rows")


def analysis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis job and return the rows of all eight standard reports."""
    return analyze_cases(
        spark, table_path(data_dir, "case_rows"), scratch_path(spark, "reports")
    ).rows


def cause_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent causes of action."""
    return build_report(_load_cases(spark, data_dir), "cause_top10")


def province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by case count."""
    return build_report(_load_cases(spark, data_dir), "province_counts")


def claim_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases in five claim amount buckets, including empty buckets."""
    return build_report(_load_cases(spark, data_dir), "claim_segments")


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outcome's count and percentage of all cases."""
    return build_report(_load_cases(spark, data_dir), "outcome_share")


def win_rate_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean win score per cause, over cases with a known outcome."""
    return build_report(_load_cases(spark, data_dir), "win_rate_by_cause")


def win_rate_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean win score per province, over cases with a known outcome."""
    return build_report(_load_cases(spark, data_dir), "win_rate_by_province")


def support_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, exact median, minimum and maximum of the support rate."""
    return build_report(_load_cases(spark, data_dir), "support_rate_summary")


def support_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of support rates clipped to [0, 2]."""
    return build_report(_load_cases(spark, data_dir), "support_rate_histogram")


def cause_province_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and win rates by cause and province, with subtotals and a grand total."""
    return comparisons.cause_province_cube(_load_cases(spark, data_dir))


def top_causes_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent causes within each province."""
    return comparisons.top_causes_by_province(_load_cases(spark, data_dir))


def win_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rates by defendant absence, e-signature validity, representation and public notice."""
    return comparisons.win_rate_by_factor(_load_cases(spark, data_dir))


def recovery_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total claimed and the share awarded per claim amount bucket."""
    return comparisons.recovery_by_segment(_load_cases(spark, data_dir))


def trial_days_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of trial duration in days per court."""
    return comparisons.trial_days_by_court(_load_cases(spark, data_dir))


def court_win_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each court's win rate with the expected rate for its mix of causes."""
    return comparisons.court_win_comparison(_load_cases(spark, data_dir))


def monthly_win_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and win rates by judgment month, using dates from the result lists."""
    return comparisons.monthly_win_trend(
        _load_cases(spark, data_dir), load(spark, data_dir, "listing_rows")
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of the support rate per cause."""
    return estimates.rate_quantiles(_load_cases(spark, data_dir))


def approx_collection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct case counts by export date."""
    return track_growth(
        spark, table_path(data_dir, "case_rows"), scratch_path(spark, "growth")
    ).rows


def approx_repeat_plaintiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies that sue often enough to skew the statistics."""
    return estimates.repeat_plaintiffs(_load_cases(spark, data_dir))
