"""Queries on scraped result lists."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.lists import build_master_list, consolidate_lists
from docketry.plans import listing
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, table_path


def list_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case number, court, date, title and link from each scraped row's unstructured cells."""
    return listing.normalize_listing(load(spark, data_dir, "listing_rows"))


def list_consolidate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the list job, merging the pages within each crawl's page limit into one deduplicated, numbered list."""
    listing_path = table_path(data_dir, "listing_rows")
    crawls_path = table_path(data_dir, "crawl_runs")
    return consolidate_lists(
        spark, listing_path, scratch_path(spark, "lists"), crawl_runs=crawls_path
    ).rows


def list_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 entries of each consolidated list and the number omitted."""
    listing_df = load(spark, data_dir, "listing_rows")
    crawls_df = load(spark, data_dir, "crawl_runs")
    return listing.preview(listing.within_page_limit(listing_df, crawls_df))


def master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cases across all crawls, returning each case's first occurrence and occurrence count."""
    return build_master_list(
        spark, table_path(data_dir, "listing_rows"), scratch_path(spark, "master_list")
    ).rows


def crawl_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scraped rows, distinct cases and new cases per crawl."""
    return listing.crawl_yield(
        load(spark, data_dir, "crawl_runs"), load(spark, data_dir, "listing_rows")
    )


def listing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listed cases present in the case table, per court."""
    return listing.coverage(
        load(spark, data_dir, "listing_rows"), load(spark, data_dir, "case_rows")
    )


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the case numbers and document tokens that identify the same case."""
    return listing.resolve_case_identities(load(spark, data_dir, "listing_rows"))
