"""Queries on landed HTML pages and the multi-stage pipelines that process them."""

from pyspark.sql import DataFrame, SparkSession

from docketry.jobs.parse import collect_decisions, parse_pages
from docketry.jobs.workflow import Workspace, run_stages
from docketry.plans import pages
from docketry.sources.storage import scratch_path
from docketry.sources.tables import load, spread, table_path


def _parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_page_parts(
        spread(load(spark, data_dir, "raw_pages").drop("landed_at"))
    )


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each HTML file to text, with its length and replacement character count."""
    return pages.decode_pages(load(spark, data_dir, "raw_pages"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's decision text and the container it was found in."""
    return _parts(spark, data_dir).select("source_file", "container", "main_text")


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the case number, cause, court and title from each page's markup."""
    return _parts(spark, data_dir).select(
        "source_file", "case_no", "cause", "court", "doc_title"
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page container usage and blank metadata fields per week."""
    return pages.layout_drift(spread(load(spark, data_dir, "raw_pages")))


def parse_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the parse job and return the preview table, with one row per HTML file."""
    pages_path = table_path(data_dir, "raw_pages")
    provinces_path = table_path(data_dir, "provinces")
    output_dir = scratch_path(spark, "preview")
    return parse_pages(
        spark,
        pages_path,
        f"{output_dir}/csv",
        f"{output_dir}/json",
        provinces=provinces_path,
    ).rows


def lists_to_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fetch, parse and export, and return the cleaned case table with a flag for pages fetched in this run."""
    workspace = scratch_path(spark, "workspace")
    run_stages(
        spark,
        workspace,
        lists=table_path(data_dir, "list_files"),
        responses=table_path(data_dir, "fetch_responses"),
        pages=table_path(data_dir, "raw_pages"),
        provinces=table_path(data_dir, "provinces"),
        stop="export",
    )
    return Workspace(spark, workspace).cases_with_origin()


def pages_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run parse, export and analysis on the landed pages and return the rows of all eight reports."""
    pages_path = table_path(data_dir, "raw_pages")
    provinces_path = table_path(data_dir, "provinces")
    return run_stages(
        spark,
        scratch_path(spark, "workspace"),
        pages=pages_path,
        provinces=provinces_path,
    ).rows.drop("bar_no")


def crawl_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the scraped rows and return the rows of all eight reports per crawl."""
    tables = {"responses": "fetch_responses", "pages": "raw_pages"}
    tables |= {name: name for name in ("listing_rows", "crawl_runs", "provinces")}
    input_paths = {
        parameter: table_path(data_dir, name) for parameter, name in tables.items()
    }
    return run_stages(
        spark, scratch_path(spark, "workspace"), per_crawl=True, **input_paths
    ).rows


def pages_to_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one decision text per case from all landed and manually saved pages."""
    return collect_decisions(
        spark, table_path(data_dir, "raw_pages"), scratch_path(spark, "collection")
    ).rows
