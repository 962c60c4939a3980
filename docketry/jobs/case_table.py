"""Jobs that maintain and validate the case table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.rules import PROVINCES
from docketry.jobs.common import JobResult, run_concurrently, publish_table
from docketry.plans import backfill, corrections, estimates, release, review
from docketry.plans import cases as case_plans
from docketry.plans.exporting import parse_failed
from docketry.plans.extraction import decision_fields
from docketry.schema import TARGET_TERM, string_columns_ddl
from docketry.sources.files import write_csv
from docketry.sources.inputs import read_case_cells, read_provinces
from docketry.sources.keyed_table import VERSION, KeyedTable
from docketry.sources.storage import (
    Scratch,
    materialize_with_metrics,
    check_not_input_path,
    write_with_metrics,
    write_table,
)
from docketry.sources.tables import read_table, spread


def get_merged_cases_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the case table maintained by ``upsert_cases``, which includes each row's last merge action."""
    value_columns_ddl = string_columns_ddl(*case_plans.VALUE_COLUMNS)
    schema = StructType.fromDDL(
        f"source_file STRING, {value_columns_ddl}, as_of TIMESTAMP_NTZ, merge_action STRING"
    )
    return KeyedTable(spark, f"{output}/cases", ["source_file"], schema)


def get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of rows that ``upsert_cases`` quarantined because of parse errors."""
    return KeyedTable(spark, f"{output}/quarantine", ["source_file", "parsed_at"])


def upsert_cases(
    spark: SparkSession, preview_rows: str, output: str, *, case_rows: str | None = None
) -> JobResult:
    """Upsert newly parsed rows into the case table by source file. Stale or failed rows never overwrite existing ones.

    The ``cases`` table in the output folder is seeded with the latest exports in ``case_rows``, if given. Each merge
    writes only changed rows and becomes visible only once complete. Rows with a parse error go to ``quarantine``.
    """
    incoming_df = read_table(spark, preview_rows, "preview_rows")
    table = get_merged_cases_table(spark, output)
    quarantine_table = get_quarantine_table(spark, output)

    def merge_cases() -> int:
        if case_rows and table.version() is None:
            seed_df = case_plans.latest_exports(
                read_table(spark, case_rows, "case_rows"), *case_plans.VALUE_COLUMNS
            )
            table.upsert(
                seed_df.withColumnRenamed("exported_at", "as_of").withColumn(
                    "merge_action", F.lit("inserted")
                )
            )
        return table.upsert(case_plans.get_upsert_changes(table.read(), incoming_df))

    version, _ = run_concurrently(
        spark,
        merge_cases,
        lambda: quarantine_table.upsert(incoming_df.where(parse_failed()).distinct()),
    )
    merge_action = F.when(F.col(VERSION) == version, F.col("merge_action")).otherwise(
        "kept"
    )
    return JobResult(
        table.read(with_version=True)
        .withColumn("merge_action", merge_action)
        .drop(VERSION),
        {"version": version},
    )


def write_current_cases(spark: SparkSession, case_rows: str, output: str) -> JobResult:
    """Deduplicate the appended exports and write a table with the current row for each case."""
    return publish_table(
        case_plans.current_cases(read_table(spark, case_rows, "case_rows")), output
    )


def write_case_history(spark: SparkSession, case_rows: str, output: str) -> JobResult:
    """Write a history table with every version of each file's fields and its validity period."""
    return publish_table(
        case_plans.history(read_table(spark, case_rows, "case_rows")), output
    )


def validate_cases(
    spark: SparkSession, case_rows: str, provinces: str, output: str
) -> JobResult:
    """Check distinct rows for invalid manual edits and split them into the ``clean`` and ``quarantine`` tables.

    The result lists the cells that failed validation.
    """
    validated_df = case_plans.with_failing_fields(
        read_table(spark, case_rows, "case_rows"),
        read_table(spark, provinces, "provinces"),
    )
    is_invalid = F.size("failing_fields") > 0
    validated_df, metrics = materialize_with_metrics(
        validated_df,
        n_clean=F.count_if(~is_invalid),
        n_quarantined=F.count_if(is_invalid),
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_table(
            validated_df.where(~is_invalid).drop("failing_fields"), f"{output}/clean"
        ),
        lambda: write_table(validated_df.where(is_invalid), f"{output}/quarantine"),
    )
    return JobResult(case_plans.failing_cells(quarantined_df), metrics)


def track_growth(spark: SparkSession, case_rows: str, output: str) -> JobResult:
    """Upsert one sketch per export date and estimate the collection's growth from all stored sketches.

    ``case_rows`` only needs to contain the new dates, but each must be complete. Reloading a date replaces its sketch.
    """
    sketches_df = estimates.daily_sketches(read_table(spark, case_rows, "case_rows"))
    table = KeyedTable(spark, f"{output}/sketches", ["export_date"], sketches_df.schema)
    table.upsert(sketches_df)
    return publish_table(estimates.collection_growth(table.read()), f"{output}/growth")


def write_review_queue(
    spark: SparkSession, preview_rows: str, output: str
) -> JobResult:
    """Write rows with suspect parse results to CSV for manual review."""
    queue_df = review.find_suspect_parses(
        read_table(spark, preview_rows, "preview_rows")
    )
    queue_df, metrics = materialize_with_metrics(queue_df, n_queued=F.count("*"))
    write_csv(queue_df, output)
    return JobResult(queue_df, metrics)


def merge_reviews(
    spark: SparkSession,
    decisions: str,
    reviews: str,
    output: str,
    *,
    provinces: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Override extracted outcomes and amounts with manually reviewed values, and flag conflicting reviews.

    Overwrites three tables in the output folder: ``cases`` with all 13 fields, ``changes`` with the old and new value
    of each changed cell, and ``set_aside`` with reviews that reference an unknown decision or have an invalid value.
    """
    texts_df = read_table(spark, decisions, "decision_texts")
    labels_df = read_table(spark, reviews, "review_labels")
    fields_df = decision_fields(
        spread(texts_df), read_provinces(spark, provinces), term
    )
    with Scratch(spark) as scratch:
        corrected_df = scratch.table(
            corrections.apply_corrections(fields_df, labels_df)
        )
        cases_result, changes_result, rejected_result = run_concurrently(
            spark,
            lambda: publish_table(corrected_df.drop("extracted"), f"{output}/cases"),
            lambda: publish_table(
                corrections.changed_cells(corrected_df), f"{output}/changes"
            ),
            lambda: publish_table(
                corrections.find_invalid_reviews(labels_df, texts_df),
                f"{output}/set_aside",
            ),
        )
    results = {
        "n_cases": cases_result,
        "n_changes": changes_result,
        "n_set_aside": rejected_result,
    }
    return JobResult(
        cases_result.rows,
        {name: result.figures["n_rows"] for name, result in results.items()},
    )


def _read_exports(spark: SparkSession, cases: str, term: str) -> DataFrame:
    exports_df = read_case_cells(
        spark, cases, "case table (run the export job first)", term, ["exported_at"]
    )
    return exports_df.withColumn(
        "exported_at", F.col("exported_at").try_cast("timestamp_ntz")
    )


def backfill_cases(
    spark: SparkSession,
    cases: str,
    listing_rows: str,
    output: str,
    *,
    provinces: str | None = None,
    place_names: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Backfill each case's missing cause, court and province from its other exports, its title and the result lists.

    ``cases`` is a case table or case CSV. Overwrites two tables in the output folder: ``cases``, an input for the
    analysis job with one row per case and the source of each of the three values, and ``filled``, with the old and new
    value of each backfilled cell. The metrics count the backfilled and still-missing values per field.
    """
    exports_df = _read_exports(spark, cases, term)
    listing_df = read_table(spark, listing_rows, "listing_rows")
    default_provinces_df = spark.range(1).select(
        F.posexplode(F.lit(list(PROVINCES))).alias("priority", "province")
    )
    provinces_df = (
        read_provinces(spark, provinces) if provinces else default_provinces_df
    )
    places_df = read_table(spark, place_names, "place_names") if place_names else None
    metric_exprs = {
        f"n_{name}_filled": F.count_if(F.col(f"{name}_source") != backfill.OWN)
        for name in backfill.FILLED
    }
    metric_exprs |= {
        f"n_{name}_unknown": F.count_if(F.isnull(name)) for name in backfill.FILLED
    }
    with Scratch(spark) as scratch:
        backfilled_df = backfill.backfilled_cases(
            exports_df, listing_df, provinces_df, places_df, scratch
        )
        backfilled_df, metrics = write_with_metrics(
            backfilled_df, scratch.path(), **metric_exprs
        )
        check_not_input_path(exports_df, f"{output}/cases")
        written_df, _ = run_concurrently(
            spark,
            lambda: write_table(backfilled_df.drop("were"), f"{output}/cases"),
            lambda: write_table(
                backfill.filled_cells(backfilled_df), f"{output}/filled"
            ),
        )
    return JobResult(written_df, metrics)


def release_cases(
    spark: SparkSession, cases: str, output: str, *, k: int = 5, term: str = TARGET_TERM
) -> JobResult:
    """Write a case table or case CSV as a k-anonymous CSV for sharing, where each row matches at least ``k`` cases.

    Case numbers, courts, files, titles and exact amounts are dropped, and rare provinces and causes are suppressed. The
    metrics count the cases at each suppression level and those withheld entirely.
    """
    exports_df = _read_exports(spark, cases, term)
    level = F.col("level")
    metric_exprs = {
        f"n_level_{i}": F.count_if(level == i)
        for i in range(len(release.HIDDEN_IN_TURN) + 1)
    }
    metric_exprs["n_withheld"] = F.count_if(level.isNull())
    anonymized_df, metrics = materialize_with_metrics(
        release.anonymize_cases(exports_df, k), **metric_exprs
    )
    write_csv(released_df := anonymized_df.where(level.isNotNull()), output)
    return JobResult(released_df, metrics)
