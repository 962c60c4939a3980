"""Streaming jobs. Each one processes all available data in its source table and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from docketry.sources.arrivals import read_table_stream
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, table_path
from docketry.streaming import case_table, collection, fetch_monitor


def _load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, table_name), table_name)


def stream_list_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of search results, keeping the first row per crawl and case."""
    listing_rows = _load_stream(spark, data_dir, "listing_rows")
    return (
        collection.consolidate_lists(listing_rows, scratch_path(spark, "lists"))
        .finish()
        .drop("dedupe_key")
    )


def stream_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the queue of pages to fetch from the stream of list files."""
    lists = _load_stream(spark, data_dir, "list_files")
    landed_pages = load(spark, data_dir, "raw_pages")
    return collection.queue_fetches(
        lists, landed_pages, scratch_path(spark, "queue")
    ).finish()


def stream_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 13 case fields from each incoming page."""
    pages = _load_stream(spark, data_dir, "raw_pages")
    provinces = load(spark, data_dir, "provinces")
    return collection.extract_pages(
        pages, scratch_path(spark, "parsed"), provinces=provinces
    ).finish()


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per published decision and matching crawl keyword."""
    decisions = _load_stream(spark, data_dir, "decision_texts")
    crawls = load(spark, data_dir, "crawl_runs")
    return collection.alert_on_keywords(
        decisions, crawls, scratch_path(spark, "alerts")
    ).finish()


def stream_case_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of parsed rows and upsert the latest valid row for each file."""
    return case_table.upsert_cases(
        _load_stream(spark, data_dir, "preview_rows"), scratch_path(spark, "cases")
    ).finish()


def stream_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate case counts and win rates per province from the stream of exports."""
    exports = _load_stream(spark, data_dir, "case_rows")
    return (
        case_table.track_win_rates(exports, scratch_path(spark, "win_rates"))
        .finish()
        .drop("score_sum")
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, short and empty fetches per hour from the stream of responses."""
    responses = _load_stream(spark, data_dir, "fetch_responses")
    return fetch_monitor.track_fetch_health(
        responses, scratch_path(spark, "health")
    ).finish()


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect failure bursts, periods when the site blocked a fetch run, in the stream of responses."""
    responses = _load_stream(spark, data_dir, "fetch_responses")
    return fetch_monitor.detect_failure_bursts(
        responses, scratch_path(spark, "bursts")
    ).finish()
