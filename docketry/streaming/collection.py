"""Streaming jobs that ingest result pages, list files, landed pages and newly published decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.operators.groups import first_per_key
from docketry.plans import listing, pages, search, worklist
from docketry.plans.cases import VALUE_COLUMNS
from docketry.schema import SEARCH_PAGE, SITE, TARGET_TERM, string_columns_ddl
from docketry.sources import folders
from docketry.sources.batch_log import BatchLog
from docketry.sources.inputs import to_page_rows
from docketry.sources.keyed_table import STORED, KeyedTable
from docketry.sources.manifest import Manifest
from docketry.sources.storage import Scratch, require_path, scratch_path
from docketry.sources.tables import spread
from docketry.streaming.runner import RunningStream, run_periodically, start

PARSED_PAGES_SCHEMA = f"source_file STRING, landed_at TIMESTAMP_NTZ, {string_columns_ddl(*VALUE_COLUMNS)}, unreadable BOOLEAN"
QUEUE_SCHEMA = (
    "source_file STRING, url STRING, first_listed_at TIMESTAMP_NTZ, n_entries BIGINT"
)
ALERTS_SCHEMA = (
    "doc_id BIGINT, keyword STRING, first_at INT, published_at TIMESTAMP_NTZ"
)


def consolidate_lists(
    listing_rows: DataFrame,
    output: str,
    *,
    site: str = SITE,
    interval: str | None = None,
) -> RunningStream:
    """Deduplicate cases within each crawl, keeping the first row by page and position even if it arrives late.

    The stream is stateless: each micro-batch looks up its keys in the target table. The table is sorted by crawl, so
    lookups skip the rows of finished crawls while still supporting arbitrarily late data.
    """
    spark = listing_rows.sparkSession
    entries = listing.entries_with_dedupe_key(listing_rows, site)
    keys = ["crawl_id", "dedupe_key"]
    order_by = ["page_no", "pos"]
    table = KeyedTable(spark, f"{output}/table", keys, entries.schema)
    is_earlier = F.isnull(STORED) | (
        F.struct(*order_by) < F.struct(*(f"{STORED}.{name}" for name in order_by))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            table.upsert(
                table.with_stored(
                    first_per_key(batch_df, keys, order_by), scratch
                ).where(is_earlier),
                batch_id,
            )

    return start(entries, write_batch, [table], output, interval)


def queue_fetches(
    list_files: DataFrame,
    raw_pages: DataFrame,
    output: str,
    *,
    base_url: str = SEARCH_PAGE,
    interval: str | None = None,
) -> RunningStream:
    """Maintain a fetch queue with one row per listed page that had not landed when the stream started."""
    spark = list_files.sparkSession
    keys = ["source_file"]
    landed_table = KeyedTable(spark, scratch_path(spark, "landed"), keys)
    landed_table.upsert(worklist.landed_files(raw_pages))
    table = KeyedTable(spark, f"{output}/table", keys, StructType.fromDDL(QUEUE_SCHEMA))
    merged_columns = {
        name: F.least(name, f"{STORED}.{name}") for name in ("url", "first_listed_at")
    }
    merged_columns["n_entries"] = F.col("n_entries") + F.zeroifnull(
        f"{STORED}.n_entries"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        listed_pages = (
            worklist.entries_within_limit(batch_df, base_url)
            .where(F.isnotnull("url"))
            .groupBy(keys)
            .agg(
                F.min("url").alias("url"),
                F.min("written_at").alias("first_listed_at"),
                F.count("*").alias("n_entries"),
            )
        )
        with Scratch(spark) as scratch:
            pending_pages = (
                landed_table.with_stored(listed_pages, scratch)
                .where(F.isnull(STORED))
                .drop(STORED)
            )
            table.upsert(
                table.with_stored(pending_pages, scratch).withColumns(merged_columns),
                batch_id,
            )

    return start(list_files, write_batch, [table], output, interval)


def _parse_raw_pages(
    raw_pages: DataFrame, provinces: DataFrame | None, term: str
) -> DataFrame:
    return pages.parse_pages(raw_pages, provinces, term).withColumn(
        "unreadable", F.col("parse_error").isNotNull()
    )


def extract_pages(
    raw_pages: DataFrame,
    output: str,
    *,
    provinces: DataFrame | None = None,
    term: str = TARGET_TERM,
    interval: str | None = None,
) -> RunningStream:
    """Parse pages into the 13 fields as they land, appending each to a table exactly once."""
    table = BatchLog(
        raw_pages.sparkSession,
        f"{output}/table",
        StructType.fromDDL(PARSED_PAGES_SCHEMA),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_parse_raw_pages(spread(batch_df), provinces, term), batch_id)

    return start(raw_pages, write_batch, [table], output, interval)


def extract_saved_pages(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    provinces: DataFrame | None = None,
    term: str = TARGET_TERM,
    interval: str | None = None,
) -> RunningStream:
    """Parse a folder of HTML files like ``extract_pages``, ingesting them the same way as the batch jobs.

    The folder is listed at startup and at every interval, and new files are committed as a new ``manifest`` version.
    Stream offsets are manifest versions, so each micro-batch reads only its own files.
    """
    require_path(spark, folder, "page folder")
    manifest = Manifest(spark, f"{output}/manifest")
    table = BatchLog(spark, f"{output}/table", StructType.fromDDL(PARSED_PAGES_SCHEMA))

    def register_new_files() -> None:
        with Scratch(spark) as scratch:
            files = folders.list_files(spark, folder, scratch=scratch)
            manifest.add_new(files.where(pages.is_parsable(F.col("source_file"))))

    def write_batch(files: DataFrame, batch_id: int) -> None:
        table.append(
            _parse_raw_pages(to_page_rows(files, folder), provinces, term), batch_id
        )

    if not interval and manifest.version() is not None:
        # availableNow runs a single batch for a Python source, so replay any interrupted batch in a separate run first.
        start(
            manifest.follow(), write_batch, [table], output, None
        ).query.awaitTermination()
    register_new_files()
    running_stream = start(manifest.follow(), write_batch, [table], output, interval)
    if interval:
        run_periodically(spark, running_stream.query, register_new_files, interval)
    return running_stream


def alert_on_keywords(
    decision_texts: DataFrame,
    crawl_runs: DataFrame,
    output: str,
    *,
    term: str = TARGET_TERM,
    interval: str | None = None,
) -> RunningStream:
    """Append one alert per newly published decision and matching crawl keyword.

    ``term`` is the default for crawls without a keyword.
    """
    searches = search.saved_searches(crawl_runs, search.SearchConfig(term))
    finder = search.build_keyword_finder(searches.where(F.col("keyword") != ""))
    table = BatchLog(
        decision_texts.sparkSession,
        f"{output}/table",
        StructType.fromDDL(ALERTS_SCHEMA),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            finder.find(batch_df, "body").withColumnRenamed("term", "keyword"), batch_id
        )

    return start(
        decision_texts.select("doc_id", "published_at", "body"),
        write_batch,
        [table],
        output,
        interval,
    )
