"""Jobs that extract the 13 fields from HTML pages or plain text."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.errors import MissingInputError
from docketry.functions.text import empty_to_null
from docketry.jobs.common import JobResult, run_concurrently, publish_table
from docketry.jobs.refresh import get_parsed_pages_table, refresh_pages
from docketry.operators.markup import CONTAINERS
from docketry.plans import disputes, extraction
from docketry.plans import pages as page_plans
from docketry.schema import PREVIEW_COLUMNS, TARGET_TERM, headers
from docketry.sources.files import read_text_csv, read_text_json, write_csv, write_json
from docketry.sources.inputs import read_pages, read_provinces
from docketry.sources.storage import Scratch, materialize, write_with_metrics
from docketry.sources.tables import append_run, read_table, spread


def write_preview(
    preview: DataFrame,
    csv_output: str,
    json_output: str,
    term: str = TARGET_TERM,
    sort_csv: bool = False,
) -> None:
    """Overwrite the preview as CSV (optionally sorted by ``source_file``) and as JSON Lines. Nulls become ''."""
    output_df = preview.select(*PREVIEW_COLUMNS).fillna("")
    column_headers = headers(PREVIEW_COLUMNS, term)
    run_concurrently(
        preview.sparkSession,
        lambda: write_csv(
            output_df.orderBy("source_file") if sort_csv else output_df,
            csv_output,
            column_headers,
        ),
        lambda: write_json(output_df, json_output, column_headers),
    )


def read_preview(
    spark: SparkSession, csv_path: str, json_path: str, term: str = TARGET_TERM
) -> DataFrame:
    """Return the union of the CSV and JSON outputs of ``write_preview``, tagged with ``file_format``."""
    column_headers = headers(PREVIEW_COLUMNS, term)
    csv_df = read_text_csv(spark, csv_path, column_headers).select(
        F.lit("csv").alias("file_format"), "*"
    )
    json_df = read_text_json(spark, json_path, column_headers).select(
        F.lit("json").alias("file_format"), "*"
    )
    return csv_df.unionByName(json_df)


def parse_pages(
    spark: SparkSession,
    pages: str,
    csv_output: str,
    json_output: str,
    *,
    state: str | None = None,
    afresh: bool = False,
    append_to: str | None = None,
    pattern: str = page_plans.HTML_FILES,
    containers: Sequence[str] = CONTAINERS,
    provinces: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Parse landed HTML pages into the preview table and write it as CSV and JSON.

    ``pages`` is a folder of HTML files, a page table or a page store. An unreadable page produces a blank row with a
    ``parse_error``. If ``append_to`` is given, the rows are also timestamped and appended to that ``preview_rows`` table.
    ``pattern`` filters the files, and ``containers`` lists the selectors (".class", "#id" or tag) tried for the text.
    With a ``state`` folder, a rerun parses only new and changed pages unless ``afresh`` is set; see ``refresh_pages``.
    """
    if state:
        options = {
            "pattern": pattern,
            "containers": containers,
            "provinces": provinces,
            "term": term,
        }
        metrics = refresh_pages(spark, pages, state, afresh=afresh, **options).figures
        preview_df = (
            get_parsed_pages_table(spark, state).read().select(*PREVIEW_COLUMNS)
        )
    else:
        pages_df = read_pages(spark, pages, for_parsing=True).select(
            "source_file", "content"
        )
        parsed_df = page_plans.parse_pages(
            pages_df, read_provinces(spark, provinces), term, containers, pattern
        )
        metrics, preview_df = {}, materialize(parsed_df)
    metrics |= (
        preview_df.agg(
            F.count("*").alias("n_pages"), F.count("parse_error").alias("n_errors")
        )
        .first()
        .asDict()
    )
    if not metrics["n_pages"]:
        raise MissingInputError(f"There is no HTML file in {pages}.")
    write_preview(preview_df, csv_output, json_output, term, sort_csv=True)
    if append_to:
        append_run(preview_df, append_to, "parsed_at", datetime.now())
    written_df = read_text_csv(spark, csv_output, headers(PREVIEW_COLUMNS, term))
    return JobResult(
        written_df.withColumn("parse_error", empty_to_null("parse_error")), metrics
    )


def collect_decisions(
    spark: SparkSession,
    pages: str,
    output: str,
    *,
    pattern: str = page_plans.ALL_PAGE_FILES,
    containers: Sequence[str] = page_plans.ALL_CONTAINERS,
) -> JobResult:
    """Extract one decision text per case from landed and manually saved pages, for use by the text queries.

    Overwrites the ``decisions`` and ``left_out`` tables in the output folder. The latter lists each file that matches
    the pattern but was excluded, with the reason: unreadable, no_case_number or further_copy.
    """
    pages_df = read_pages(spark, pages, for_parsing=True)
    with Scratch(spark) as scratch:
        texts_df = scratch.table(
            page_plans.extract_decisions(pages_df, containers, pattern)
        )
        deduplicated_df, metrics = write_with_metrics(
            page_plans.deduplicate_case_texts(texts_df),
            f"{output}/decisions",
            n_cases=F.count("*"),
        )
        excluded_df = texts_df.select("source_file", "case_no", "reason").join(
            deduplicated_df, "source_file", "left_anti"
        )
        excluded_result = publish_table(
            excluded_df.fillna("further_copy", ["reason"]), f"{output}/left_out"
        )
    return JobResult(
        deduplicated_df, metrics | {"n_left_out": excluded_result.figures["n_rows"]}
    )


def extract_decision_fields(
    spark: SparkSession,
    decisions: str,
    output: str,
    *,
    provinces: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Extract the 13 typed fields from plain-text decisions and write them as a table."""
    texts_df = spread(read_table(spark, decisions, "decision_texts"))
    return publish_table(
        extraction.decision_fields(texts_df, read_provinces(spark, provinces), term),
        output,
    )


def build_dispute_table(
    spark: SparkSession, decisions: str, output: str, *, provinces: str | None = None
) -> JobResult:
    """Aggregate each dispute's decisions, reposts and appeals into one row with its first and final outcomes.

    Overwrites two tables in the output folder: ``disputes``, and ``members``, which maps each decision to its dispute
    or to the reason it has none: no_text, or a cycle in the appeal chain.
    """
    texts_df = spread(read_table(spark, decisions, "decision_texts"))
    with Scratch(spark) as scratch:
        facts_df = scratch.table(
            disputes.extract_decision_facts(texts_df, read_provinces(spark, provinces))
        )
        originals_df = scratch.table(disputes.deduplicate_and_link_decisions(facts_df))
        disputes_result, members_result = run_concurrently(
            spark,
            lambda: publish_table(
                disputes.dispute_table(originals_df), f"{output}/disputes"
            ),
            lambda: publish_table(
                disputes.dispute_members(facts_df, originals_df), f"{output}/members"
            ),
        )
    return JobResult(
        disputes_result.rows,
        {
            "n_disputes": disputes_result.figures["n_rows"],
            "n_decisions": members_result.figures["n_rows"],
        },
    )
