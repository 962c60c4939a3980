"""Queries that build, maintain and validate the case table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs import case_table
from docketry.jobs.export import export_cases
from docketry.jobs.parse import read_preview, write_preview
from docketry.plans import backfill, cases, exporting
from docketry.schema import PREVIEW_COLUMNS, headers
from docketry.sources.csv_contents import scan_csv_files
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, table_path

# Fixed timestamp for the predefined export, so that its result is reproducible.
EXPORT_TIME = datetime(2026, 10, 1, 8)


def preview_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read preview CSV files with differing headers into one table of string columns."""
    return scan_csv_files(
        load(spark, data_dir, "preview_files"), headers(PREVIEW_COLUMNS)
    )


def preview_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the export cleaning rules to parsed rows, keeping the evidence snippet."""
    return exporting.clean_preview(
        load(spark, data_dir, "preview_rows"), keep_snippet=True
    )


def preview_write_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed rows as CSV and JSON, then read both back."""
    output = scratch_path(spark, "preview")
    write_preview(
        load(spark, data_dir, "preview_rows"), f"{output}/csv", f"{output}/json"
    )
    return read_preview(spark, f"{output}/csv", f"{output}/json")


def export_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export job on the preview CSV files and return the cleaned, timestamped case table."""
    preview_path = table_path(data_dir, "preview_files")
    return export_cases(
        spark, preview_path, scratch_path(spark, "cases"), run_time=EXPORT_TIME
    ).rows


def cases_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the case table's string columns to the types used for statistics."""
    return cases.cast_case_fields(load(spark, data_dir, "case_rows"))


def case_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly parsed rows into the stored cases and return one row per file, with its merge action."""
    incoming_path = table_path(data_dir, "preview_rows")
    stored_path = table_path(data_dir, "case_rows")
    return case_table.upsert_cases(
        spark, incoming_path, scratch_path(spark, "merged"), case_rows=stored_path
    ).rows


def case_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per case, deduplicated across source files and case number variants."""
    return case_table.write_current_cases(
        spark, table_path(data_dir, "case_rows"), scratch_path(spark, "current")
    ).rows


def case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each file's fields across exports, with validity intervals (SCD Type 2)."""
    return case_table.write_case_history(
        spark, table_path(data_dir, "case_rows"), scratch_path(spark, "history")
    ).rows


def case_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid values in the case table, i.e. values the parser could not have produced."""
    cases_path = table_path(data_dir, "case_rows")
    provinces_path = table_path(data_dir, "provinces")
    return case_table.validate_cases(
        spark, cases_path, provinces_path, scratch_path(spark, "validation")
    ).rows


def reparse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per field, how applying the latest parser run would change the stored cases."""
    return cases.reparse_diff(
        load(spark, data_dir, "case_rows"), load(spark, data_dir, "preview_rows")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and undetermined values per field and export date."""
    return cases.compute_completeness(load(spark, data_dir, "case_rows"))


def province_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer provinces from place names for courts whose name does not include a province."""
    return cases.province_repairs(
        load(spark, data_dir, "case_rows"), load(spark, data_dir, "place_names")
    )


def case_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each case's missing cause, court and province, recording the source of every value."""
    lookup_paths = {
        name: table_path(data_dir, name)
        for name in ("listing_rows", "provinces", "place_names")
    }
    cases_path = table_path(data_dir, "case_rows")
    output = scratch_path(spark, "backfilled")
    columns = (
        column for name in backfill.FILLED for column in (name, f"{name}_source")
    )
    return case_table.backfill_cases(
        spark, cases_path, output=output, **lookup_paths
    ).rows.select("case_key", *columns)


def case_number_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each case number into filing year, court code, procedure type, serial number and suffix."""
    return cases.parse_case_numbers(load(spark, data_dir, "case_rows"))


def case_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the current cases for release by bucketing amounts and enforcing k-anonymity (k = 5)."""
    return case_table.release_cases(
        spark, table_path(data_dir, "case_rows"), scratch_path(spark, "release")
    ).rows
