"""Jobs that consolidate result lists and validate list files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from docketry.jobs.common import JobResult, publish_table
from docketry.plans import listing, worklist
from docketry.schema import SITE
from docketry.sources.files import write_list_files, write_packed_lists
from docketry.sources.inputs import read_lists
from docketry.sources.storage import write_with_metrics, write_table
from docketry.sources.tables import read_table


def consolidate_lists(
    spark: SparkSession,
    listing_rows: str,
    output: str,
    *,
    crawl_runs: str | None = None,
    max_pages: int | None = None,
    folder_per_crawl: bool = False,
    site: str = SITE,
) -> JobResult:
    """Consolidate each crawl's scraped result pages into one ordered, deduplicated list.

    The page limit is ``max_pages`` if given, otherwise each crawl's setting in ``crawl_runs``, otherwise unlimited.
    Overwrites the ``entries`` table and ``lists``, the JSON input of the fetch jobs, in the output folder. Unless
    ``folder_per_crawl`` is set, each file holds many lists so that millions of crawls do not create millions of files.
    """
    listing_df = read_table(spark, listing_rows, "listing_rows")
    crawls_df = read_table(spark, crawl_runs, "crawl_runs") if crawl_runs else None
    deduplicated_df = listing.consolidate_listing(
        listing.within_page_limit(listing_df, crawls_df, max_pages), site
    )
    entries_df, metrics = write_with_metrics(
        deduplicated_df, f"{output}/entries", n_kept=F.count("*")
    )
    write_lists = write_list_files if folder_per_crawl else write_packed_lists
    write_lists(entries_df, f"{output}/lists")
    return JobResult(entries_df.drop("n_entries"), metrics)


def build_master_list(
    spark: SparkSession, listing_rows: str, output: str, *, site: str = SITE
) -> JobResult:
    """Merge all crawls into one table of distinct cases, each with its first occurrence and how often it recurred."""
    return publish_table(
        listing.master_list(read_table(spark, listing_rows, "listing_rows"), site),
        output,
    )


def check_lists(spark: SparkSession, lists: str, output: str) -> JobResult:
    """Validate list files before fetching and count their unusable entries.

    Overwrites two tables in the output folder: ``verdicts``, and ``set_aside`` with the invalid files and their content.
    """
    list_files_df = read_lists(spark, lists)
    is_invalid = F.col("verdict") != worklist.VERDICT_OK
    agg_exprs = (
        F.sum(name).cast("int").alias(name)
        for name in ("n_elements", "n_objects", "n_no_link")
    )
    validated_df = (
        worklist.validate_lists(list_files_df)
        .groupBy("list_id", "verdict")
        .agg(*agg_exprs)
    )
    list_status_df, metrics = write_with_metrics(
        validated_df,
        f"{output}/verdicts",
        n_files=F.count("*"),
        n_unusable=F.count_if(is_invalid),
    )
    write_table(
        list_files_df.join(
            list_status_df.where(is_invalid).select("list_id", "verdict"), "list_id"
        ),
        f"{output}/set_aside",
    )
    return JobResult(list_status_df, metrics)
