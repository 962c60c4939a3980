"""Queries on list files, recorded responses and the page landing directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.fetch import land_pages, plan_fetch, write_retry_backlog
from docketry.jobs.lists import check_lists
from docketry.plans import fetching, pace, pages, worklist
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, spread, table_path


def list_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all JSON list files, each with its position in its file."""
    return worklist.parse_list_entries(load(spark, data_dir, "list_files")).drop(
        "written_at"
    )


def list_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each list file and count its invalid entries."""
    return check_lists(
        spark, table_path(data_dir, "list_files"), scratch_path(spark, "list_check")
    ).rows


def url_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the absolute detail page URL for each list entry that has a link."""
    return (
        worklist.with_url(list_file_scan(spark, data_dir))
        .select("list_id", "list_index", "url")
        .dropna()
    )


def landing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target file name for each list entry that has a link."""
    return (
        worklist.with_target(list_file_scan(spark, data_dir))
        .select("list_id", "list_index", "source_file")
        .dropna()
    )


def landed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's size, whether it is complete and whether the parser will read it."""
    return pages.build_inventory(load(spark, data_dir, "raw_pages")).drop("landed_at")


def fetch_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch planning job and return each selected entry with its URL, file name and status."""
    lists_path = table_path(data_dir, "list_files")
    pages_path = table_path(data_dir, "raw_pages")
    return plan_fetch(
        spark, lists_path, pages_path, scratch_path(spark, "fetch_plan")
    ).rows


def detail_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing job on recorded responses and return each selected entry's final status and attempt count."""
    lists_path, responses_path, pages_path = (
        table_path(data_dir, name)
        for name in ("list_files", "fetch_responses", "raw_pages")
    )
    return land_pages(
        spark,
        lists_path,
        responses_path,
        scratch_path(spark, "fetch"),
        pages=pages_path,
    ).rows


def fetch_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final success and failure counts and the exit code for each list."""
    entries_df, validation_df = worklist.entries_and_verdicts(
        load(spark, data_dir, "list_files")
    )
    worklist_df = worklist.build_worklist(
        entries_df, load(spark, data_dir, "raw_pages")
    )
    status_df = fetching.resolve_fetch_status(
        worklist_df.drop("list_title"), load(spark, data_dir, "fetch_responses")
    )
    return fetching.run_counters(validation_df, status_df)


def response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded response as ``good``, ``too_short`` or ``no_page`` and add its attempt number."""
    return fetching.response_quality(load(spark, data_dir, "fetch_responses"))


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the URLs that never returned a usable page."""
    return write_retry_backlog(
        spark, table_path(data_dir, "fetch_responses"), scratch_path(spark, "backlog")
    ).rows


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile lists with the landing directory, reporting landed pages, stubs, missing pages and unlisted files."""
    return worklist.reconcile_pages(
        load(spark, data_dir, "list_files"), load(spark, data_dir, "raw_pages")
    )


def refetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return URLs saved under multiple file names and the bytes wasted on duplicates."""
    return worklist.find_duplicate_fetches(
        load(spark, data_dir, "list_files"), load(spark, data_dir, "raw_pages")
    )


def wrong_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list entries whose landed page has no decision or a different case's, and malformed case numbers."""
    return worklist.find_mismatched_pages(
        load(spark, data_dir, "list_files"), spread(load(spark, data_dir, "raw_pages"))
    )


def fetch_pace_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rate limit and retry limit violations and peak requests per minute, by host and day."""
    return pace.daily_request_rates(load(spark, data_dir, "fetch_responses"))
