"""Fetch-stage jobs that plan requests and land their recorded responses. The requests are sent elsewhere."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.jobs.common import JobResult, run_concurrently
from docketry.operators.bloom import apply_bloom_filter
from docketry.plans import fetching, worklist
from docketry.plans.pages import build_inventory, with_digest, with_size
from docketry.schema import SEARCH_PAGE, TABLE_SCHEMAS
from docketry.sources.files import write_tab_separated
from docketry.sources.inputs import read_lists, read_pages
from docketry.sources.keyed_table import REMOVED, KeyedTable
from docketry.sources.storage import (
    exists,
    materialize,
    materialize_with_metrics,
    write_with_metrics,
    write_table,
)
from docketry.sources.tables import read_table

log = logging.getLogger(__name__)


def get_page_store(spark: SparkSession, output: str) -> KeyedTable:
    """Return the page store maintained by ``land_pages``. ``response_id`` is null for pages it did not fetch."""
    schema = StructType.fromDDL(
        f"{TABLE_SCHEMAS['raw_pages']}, n_bytes BIGINT, digest STRING, response_id BIGINT"
    )
    return KeyedTable(spark, f"{output}/pages", ["source_file"], schema)


def _write_status_report(status_df: DataFrame, path: str) -> tuple[DataFrame, dict]:
    status_df, metrics = write_with_metrics(
        status_df,
        path,
        n_unusable_lists=F.count_if(F.col("verdict") != worklist.VERDICT_OK),
    )
    if metrics["n_unusable_lists"]:
        log.warning(
            "%d list files are not JSON arrays and were passed over; see %s",
            metrics["n_unusable_lists"],
            path,
        )
    return status_df, metrics


def plan_fetch(
    spark: SparkSession,
    lists: str,
    pages: str,
    output: str,
    *,
    base_url: str = SEARCH_PAGE,
    max_items: int | None = None,
    skip_existing: bool = True,
) -> JobResult:
    """Resolve each list entry's URL and file name, and build the worklist of pages still to fetch.

    ``pages`` need not exist before the first fetch. ``max_items`` overrides each list's own limit; 0 means no limit.
    Overwrites three tables in the output folder: ``entries`` with all entries and their status, ``worklist`` with the
    pending entries, and ``list_verdicts``.
    """
    requested_df, list_status_df = worklist.entries_and_verdicts(
        read_lists(spark, lists), base_url, max_items
    )
    landed_df = (
        read_pages(spark, pages, needed=requested_df)
        if skip_existing and exists(spark, pages)
        else None
    )
    planned_df = worklist.build_worklist(requested_df, landed_df)
    statuses = (worklist.PENDING, worklist.SKIPPED, worklist.NO_LINK)
    metric_exprs = {
        f"n_{status}": F.count_if(F.col("status") == status) for status in statuses
    }
    (entries_df, metrics), (_, list_metrics) = run_concurrently(
        spark,
        lambda: write_with_metrics(planned_df, f"{output}/entries", **metric_exprs),
        lambda: _write_status_report(list_status_df, f"{output}/list_verdicts"),
    )
    write_table(
        entries_df.where(F.col("status") == worklist.PENDING).drop("status"),
        f"{output}/worklist",
    )
    return JobResult(entries_df.drop("list_title"), metrics | list_metrics)


def _copy_into_store(store: KeyedTable, pages: DataFrame, mirror: bool) -> None:
    """Upsert pages that are missing or stale in the store, and replace fetched stubs with complete pages."""
    source_df = with_digest(with_size(pages)).withColumns(
        {"response_id": F.lit(None).cast("long"), REMOVED: F.lit(False)}
    )
    if store.version() is None:
        store.upsert(source_df)
        return
    source = F.col("given")
    stored = F.col("stored")
    metadata = F.struct("digest", "landed_at", "complete", "response_id")
    stored_df = build_inventory(store.read()).select(
        "source_file", metadata.alias("stored")
    )
    joined_df = (
        build_inventory(source_df)
        .select("source_file", metadata.alias("given"))
        .join(stored_df, "source_file", "full")
    )
    not_fetched = stored["response_id"].isNull()
    can_overwrite = not_fetched | source["complete"] & (
        ~stored["complete"] | F.lit(mirror)
    )
    needs_sync = F.when(source.isNull(), not_fetched & F.lit(mirror)).otherwise(
        can_overwrite & ~source.eqNullSafe(stored)
    )
    pending_df, metrics = materialize_with_metrics(
        joined_df.where(needs_sync).select(
            "source_file", source.isNull().alias(REMOVED)
        ),
        n_due=F.count("*"),
    )
    if metrics["n_due"]:
        candidates_df = apply_bloom_filter(
            source_df, pending_df, F.xxhash64("source_file"), metrics["n_due"]
        )
        changed_df = candidates_df.join(pending_df, "source_file", "left_semi")
        store.upsert(
            changed_df.unionByName(pending_df.where(REMOVED), allowMissingColumns=True)
        )


def land_pages(
    spark: SparkSession,
    lists: str,
    responses: str,
    output: str,
    *,
    pages: str | None = None,
    tries: int = 3,
    base_url: str = SEARCH_PAGE,
    max_items: int | None = None,
    skip_existing: bool = True,
    across_lists: bool = False,
    mirror_pages: bool = False,
) -> JobResult:
    """Match list entries to recorded responses, land valid pages, reject undersized ones and log failures.

    The output folder contains the page store ``pages``, seeded from the input pages; ``failure_log``, to which the URL
    and title of each failed entry are appended; and the ``outcomes``, ``list_verdicts`` and ``counters`` tables.
    A rerun skips pages that have already landed. The run is marked as failed if any entry is bad or any list is invalid.
    With ``across_lists``, an entry may use responses recorded for its URL under any list.

    Input pages modified since the last copy are copied again. With ``mirror_pages``, copies of deleted input pages are
    removed from the store, and a complete input page overwrites a fetched one, as it would in a new store.
    """
    list_files_df = read_lists(spark, lists)
    responses_df = read_table(spark, responses, "fetch_responses")
    store = get_page_store(spark, output)
    (entries_df, list_status_df), _ = run_concurrently(
        spark,
        lambda: worklist.entries_and_verdicts(list_files_df, base_url, max_items),
        lambda: pages
        and _copy_into_store(store, read_pages(spark, pages), mirror_pages),
    )

    def write_outcomes() -> DataFrame:
        planned_df = worklist.build_worklist(
            entries_df, store.find(entries_df) if skip_existing else None
        )
        return write_table(
            fetching.resolve_fetch_status(
                planned_df, responses_df, tries, skip_existing, across_lists
            ),
            f"{output}/outcomes",
        )

    outcomes_df, (list_status_df, list_metrics) = run_concurrently(
        spark,
        write_outcomes,
        lambda: _write_status_report(list_status_df, f"{output}/list_verdicts"),
    )
    failures_df = outcomes_df.where(F.col("status") == fetching.FAILED).select(
        "url", "list_title"
    )
    run_concurrently(
        spark,
        lambda: store.upsert(
            with_digest(with_size(fetching.fetched_pages(outcomes_df, responses_df)))
        ),
        lambda: write_tab_separated(failures_df, f"{output}/failure_log", append=True),
    )
    metric_exprs = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in ("n_ok", "n_bad")
    }
    _, metrics = write_with_metrics(
        fetching.run_counters(list_status_df, outcomes_df),
        f"{output}/counters",
        **metric_exprs,
    )
    failed = bool(metrics["n_bad"] or list_metrics["n_unusable_lists"])
    return JobResult(
        outcomes_df.drop("url", "list_title"), metrics | list_metrics, failed
    )


def write_retry_backlog(spark: SparkSession, responses: str, output: str) -> JobResult:
    """Write the URLs that never returned a usable page as TSV, for retry or manual download."""
    backlog_df = fetching.retry_backlog(read_table(spark, responses, "fetch_responses"))
    backlog_df, metrics = materialize_with_metrics(backlog_df, n_addresses=F.count("*"))
    write_tab_separated(backlog_df, output)
    return JobResult(backlog_df, metrics)
