"""Normalize and deduplicate scraped result rows into case lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.case_numbers import (
    RESULT_ROW_CASE_NUMBER_PATTERN,
    normalize_case_number,
    with_wide_brackets,
)
from docketry.functions.text import empty_to_null, null_to_empty, trim
from docketry.functions.urls import DOCUMENT_PARAMETER
from docketry.operators.graph import connected_components
from docketry.operators.groups import (
    block_filter_pushdown,
    first_per_key,
    lookup,
    top_per_key,
)
from docketry.operators.ordered import OrderedGroups, group_sum, sum_before
from docketry.schema import BLANK_CATEGORY, LIST_FIELDS, SITE
from docketry.sources.storage import materialize

# A row's position in a crawl. Rows that match on these columns are duplicate deliveries.
POSITION_COLUMNS = ("crawl_id", "page_no", "pos")

# A cell is treated as the court name if it contains this keyword and is shorter than this limit.
COURT_WORD, COURT_CELL_LIMIT = "法院", 120


def with_list_fields(listing: DataFrame, site: str = SITE) -> DataFrame:
    """Replace each scraped row's raw cells and link with the five ``LIST_FIELDS``, using '' for missing fields."""
    cells = F.col("cells")
    href = null_to_empty("href")

    def find_first_cell(predicate) -> Column:
        return null_to_empty(F.get(F.filter(cells, predicate), 0))

    trimmed = listing.withColumns(
        {"cells": F.transform(cells, trim), "list_title": trim("link_text")}
    )
    case_no = empty_to_null(
        F.regexp_extract(
            F.concat_ws(" ", cells, "list_title"), RESULT_ROW_CASE_NUMBER_PATTERN, 0
        )
    )
    fields = {
        "case_no": F.coalesce(
            case_no,
            find_first_cell(lambda cell: cell.contains("号") & cell.rlike(r"(?U)\d")),
        ),
        "court": find_first_cell(
            lambda cell: cell.contains(COURT_WORD) & (F.length(cell) < COURT_CELL_LIMIT)
        ),
        "judge_date": F.regexp_extract(
            F.concat_ws(" ", cells), r"(?U)\d{4}-\d{2}-\d{2}", 0
        ),
        "link": F.when(href.startswith("/"), F.concat(F.lit(site), href)).otherwise(
            href
        ),
    }
    passthrough_columns = [
        name for name in listing.columns if name not in ("cells", "link_text", "href")
    ]
    return trimmed.withColumns(fields).select(*passthrough_columns, *LIST_FIELDS)


def normalize_listing(listing: DataFrame, site: str = SITE) -> DataFrame:
    """Return the position and list fields of each scraped row, dropping duplicate deliveries."""
    return (
        with_list_fields(listing, site)
        .select(*POSITION_COLUMNS, *LIST_FIELDS)
        .distinct()
    )


def case_key() -> Column:
    """Build an entry's case key from its case number, falling back to its link, then its title, then ''."""
    return F.coalesce(
        empty_to_null("case_no"), trim(F.coalesce(empty_to_null("link"), "list_title"))
    )


def entries_with_dedupe_key(listing: DataFrame, site: str = SITE) -> DataFrame:
    """Return each row's position, list fields and ``dedupe_key``. Rows without a case key are keyed on all fields."""
    # The leading space prevents collisions with case keys, which are trimmed.
    fallback_key = F.concat(F.lit(" "), F.to_json(F.array(*LIST_FIELDS)))
    dedupe_key = F.coalesce(empty_to_null(case_key()), fallback_key).alias("dedupe_key")
    return with_list_fields(listing, site).select(
        *POSITION_COLUMNS, *LIST_FIELDS, dedupe_key
    )


def within_page_limit(
    listing: DataFrame, crawls: DataFrame | None = None, max_pages: int | None = None
) -> DataFrame:
    """Filter rows to the page limit: ``max_pages`` if given, otherwise each crawl's own setting, and at least one.

    If neither ``max_pages`` nor ``crawls`` is given, all rows are returned.
    """
    if max_pages is not None:
        return listing.where(F.col("page_no") <= max(1, max_pages))
    if crawls is None:
        return listing
    with_limits = lookup(listing, crawls.select("crawl_id", "max_pages"), ["crawl_id"])
    return with_limits.where(
        F.col("page_no") <= F.greatest("max_pages", F.lit(1))
    ).drop("max_pages")


def _deduplicate_entries(listing: DataFrame, site: str) -> DataFrame:
    entries = entries_with_dedupe_key(listing, site)
    return first_per_key(entries, ["crawl_id", "dedupe_key"], ["page_no", "pos"]).drop(
        "dedupe_key"
    )


def consolidate_listing(listing: DataFrame, site: str = SITE) -> DataFrame:
    """Keep the first row per crawl and case, adding ``list_index`` in page order and the list size ``n_entries``."""
    lists = OrderedGroups.of(
        _deduplicate_entries(listing, site),
        ["crawl_id"],
        ["page_no", "pos"],
        sized_by=listing,
    )
    with_counts = lists.measure(
        n_before=sum_before(F.lit(1)), n_entries=group_sum(F.lit(1))
    ).rows()
    return with_counts.select(
        "crawl_id",
        (F.col("n_before") + 1).alias("list_index"),
        "page_no",
        "pos",
        *LIST_FIELDS,
        "n_entries",
    )


def preview(listing: DataFrame, max_entries: int = 50, site: str = SITE) -> DataFrame:
    """Return the first ``max_entries`` entries of each consolidated list, with the number of entries omitted."""
    entries = materialize(
        _deduplicate_entries(listing, site).drop("list_title", "link")
    )
    omitted_counts = entries.groupBy("crawl_id").agg(
        F.greatest(F.count("*") - max_entries, F.lit(0)).alias("n_omitted")
    )
    return (
        top_per_key(
            entries, ["crawl_id"], ["page_no", "pos"], max_entries, "list_index"
        )
        .join(omitted_counts, "crawl_id")
        .select(
            "crawl_id",
            F.col("list_index").cast("long"),
            "case_no",
            "court",
            "judge_date",
            "n_omitted",
        )
    )


def master_list(listing: DataFrame, site: str = SITE) -> DataFrame:
    """Return the earliest record of each case across all crawls, with occurrence counts and the last-seen time."""
    entries = with_list_fields(listing, site).select(
        "scraped_at", *POSITION_COLUMNS, *LIST_FIELDS
    )
    keyed = (
        block_filter_pushdown(entries)
        .distinct()
        .withColumn("dedupe_key", case_key())
        .where(F.col("dedupe_key") != "")
    )
    cases = keyed.groupBy("dedupe_key").agg(
        F.min(F.struct(*entries.columns)).alias("first"),
        F.max("scraped_at").alias("last_seen"),
        F.count("*").alias("n_sightings"),
        F.count_distinct("crawl_id").alias("n_crawls"),
    )
    return cases.select(
        "dedupe_key",
        *(f"first.{name}" for name in LIST_FIELDS),
        F.col("first.crawl_id").alias("first_crawl_id"),
        F.col("first.scraped_at").alias("first_seen"),
        "last_seen",
        "n_sightings",
        "n_crawls",
    )


def crawl_yield(crawls: DataFrame, listing: DataFrame, site: str = SITE) -> DataFrame:
    """Count the scraped rows, distinct cases and newly discovered cases per crawl."""
    row_counts = (
        listing.select(*POSITION_COLUMNS)
        .distinct()
        .groupBy("crawl_id")
        .agg(F.count("*").alias("n_rows"))
    )
    keys = block_filter_pushdown(
        with_list_fields(listing, site).select(
            "crawl_id", "scraped_at", case_key().alias("key")
        )
    )
    first_seen = materialize(
        keys.where(F.col("key") != "")
        .groupBy("crawl_id", "key")
        .agg(F.min("scraped_at").alias("at"))
    )
    key_counts = first_seen.groupBy("crawl_id").agg(F.count("*").alias("n_keys"))
    new_key_counts = (
        first_per_key(first_seen, ["key"], ["at", "crawl_id"])
        .groupBy("crawl_id")
        .agg(F.count("*").alias("n_new"))
    )
    crawl_stats = crawls.select("crawl_id")
    for counts in (row_counts, key_counts, new_key_counts):
        crawl_stats = crawl_stats.join(counts, "crawl_id", "left")
    return crawl_stats.fillna(0)


def listed_cases(listing: DataFrame, *fields: str) -> DataFrame:
    """Select the case number, normalized to match the case table, and ``fields``. Rows without a number are dropped."""
    rows = with_list_fields(listing).select(
        with_wide_brackets(F.col("case_no")).alias("case_no"), *fields
    )
    return block_filter_pushdown(rows).where(F.col("case_no") != "")


def judgment_dates(listing: DataFrame) -> DataFrame:
    """Return the earliest valid ``judge_date`` per listed case, excluding cases without one."""
    raw_date = F.col("judge_date")
    parsed_date = F.when(raw_date.rlike(r"\A(?!0000)[0-9-]{10}\z"), raw_date).try_cast(
        "date"
    )
    dates = (
        listed_cases(listing, "judge_date")
        .groupBy("case_no")
        .agg(F.min(parsed_date).alias("judge_date"))
    )
    return dates.where(F.col("judge_date").isNotNull())


def coverage(listing: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the number and share of each court's listed cases that are present in the case table."""
    listed = (
        listed_cases(listing, "court")
        .groupBy("case_no")
        .agg(F.min(empty_to_null("court")).alias("court"))
    )
    stored = cases.select(normalize_case_number(F.col("case_no")).alias("case_no"))
    stored = block_filter_pushdown(stored).distinct().withColumn("covered", F.lit(True))
    return (
        listed.join(stored, "case_no", "left")
        .groupBy(F.coalesce("court", F.lit(BLANK_CATEGORY)).alias("court"))
        .agg(F.count("*").alias("n_listed"), F.count("covered").alias("n_covered"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_listed"))
    )


def resolve_case_identities(listing: DataFrame) -> DataFrame:
    """Group the case numbers and document tokens that identify the same case.

    The site varies both between crawls. Identifiers that appear in the same row are linked, and each connected
    component forms a group. The smallest identifier in a group is its ``group_id``.
    """
    number = F.concat(F.lit("no:"), empty_to_null("case_no"))
    token = F.concat(
        F.lit("doc:"),
        empty_to_null(
            F.regexp_extract(trim("link"), f"[?&]{DOCUMENT_PARAMETER}=([^&#]+)", 1)
        ),
    )
    identifiers = block_filter_pushdown(
        with_list_fields(listing).select(number.alias("number"), token.alias("token"))
    )
    # A row with only one identifier becomes a self-loop.
    edges = identifiers.select(
        F.coalesce("number", "token").alias("source"),
        F.coalesce("token", "number").alias("target"),
    )
    # Most components are one case number and its tokens, which merge in a single pass if case numbers rank first.
    members = materialize(
        connected_components(
            edges.dropna(),
            lambda node: F.struct(node.startswith("doc:"), F.xxhash64(node)),
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["component"], "inner", sized_by=members).select(
        F.col("node").alias("identifier"), "group_id", "group_size"
    )
