"""Job that exports the parser's preview to the case table."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docketry.jobs.common import JobResult
from docketry.operators.groups import lookup
from docketry.plans.exporting import clean_preview, with_export_time
from docketry.plans.fetching import FETCHED, SKIPPED
from docketry.schema import TARGET_TERM, headers
from docketry.sources.files import read_text_csv, write_csv
from docketry.sources.inputs import read_case_cells
from docketry.sources.tables import append_run


def export_cases(
    spark: SparkSession,
    preview: str,
    output: str,
    *,
    append_to: str | None = None,
    run_time: datetime | None = None,
    keep_snippet: bool = False,
    keep_file_names: bool = False,
    sort_by_file: bool = False,
    outcomes: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Conform the preview to the case schema, clean its values, add the export timestamp and write it as CSV.

    ``run_time`` defaults to now. ``keep_snippet`` keeps the source text of the claimed amount, and ``keep_file_names``
    exempts ``source_file`` from cleaning so that it still matches the page store. Rows are unordered unless
    ``sort_by_file`` is set. If ``append_to`` is given, the rows are also appended to that ``case_rows`` table.

    If the fetch job's ``outcomes`` table is given, the output has the rows of each list's landed files, with the list
    ID as ``crawl_id``.
    """
    run_time = run_time or datetime.now()
    preview_df = read_case_cells(
        spark, preview, "preview (run the parse job first)", term
    )
    cases_df = with_export_time(
        clean_preview(preview_df, keep_snippet, keep_file_names), run_time
    )
    key_columns = ["source_file"]
    if outcomes:
        landed_df = spark.read.parquet(outcomes).where(
            F.col("status").isin(FETCHED, SKIPPED)
        )
        crawl_files_df = landed_df.select(
            F.col("list_id").alias("crawl_id"), "source_file"
        ).distinct()
        cases_df = lookup(
            crawl_files_df, cases_df, key_columns, "inner", sized_by=landed_df
        ).select("crawl_id", *cases_df.columns)
        key_columns.insert(0, "crawl_id")
    column_headers = headers(tuple(cases_df.columns), term)
    write_csv(
        cases_df.orderBy(*key_columns) if sort_by_file else cases_df,
        output,
        column_headers,
    )
    written_df = read_text_csv(spark, output, column_headers)
    if append_to:
        append_run(
            written_df.drop("raw_amount_snippet"), append_to, "exported_at", run_time
        )
    return JobResult(written_df, {"n_cases": written_df.count()})
