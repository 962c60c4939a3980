"""Parse list files into a worklist of URLs and file names for the pages that still need to be fetched."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docketry.functions.case_numbers import build_case_key, normalize_case_number
from docketry.functions.json_arrays import parse_json_array, is_json, is_object
from docketry.functions.text import (
    first_matching_rule,
    empty_to_null,
    null_to_empty,
    trim,
)
from docketry.functions.urls import build_landing_file_name, resolve_url
from docketry.operators.groups import block_filter_pushdown, lookup, descending_time_key
from docketry.plans.pages import (
    build_inventory,
    is_complete,
    extract_page_parts,
    with_size,
)
from docketry.schema import LIST_JSON_KEYS, SEARCH_PAGE
from docketry.sources.storage import materialize

PENDING = "pending"
SKIPPED = "skipped"
NO_LINK = "no_link"
VERDICT_OK = "ok"

_ENTRY_SCHEMA = StructType(
    [StructField(key, StringType()) for key in LIST_JSON_KEYS.values()]
)


def _classify_list(content: Column, elements: Column) -> Column:
    rules = [
        (content.isNull(), "absent"),
        (elements.isNotNull(), VERDICT_OK),
        (is_json(content), "not_array"),
    ]
    return first_matching_rule(rules, "malformed")


def validate_lists(lists: DataFrame) -> DataFrame:
    """Add each file's ``verdict`` and, for valid files, counts of elements, objects and objects without a link."""

    def is_missing_link(entry: Column) -> Column:
        return trim(F.from_json(entry, _ENTRY_SCHEMA)[LIST_JSON_KEYS["link"]]) == ""

    parsed = lists.withColumn("_elements", parse_json_array(F.col("content")))
    validation_cols = {
        "verdict": _classify_list(F.col("content"), F.col("_elements")),
        "n_elements": F.array_size("_elements"),
        "n_objects": F.array_size("_objects"),
        "n_no_link": F.array_size(F.filter("_objects", is_missing_link)),
    }
    return (
        parsed.withColumn("_objects", F.filter("_elements", is_object))
        .withColumns(validation_cols)
        .drop("_elements", "_objects")
    )


def _elements(
    lists: DataFrame, item_limit: Column | None, judged: bool = False
) -> DataFrame:
    """Explode each list into a ``verdict`` row (blank unless ``judged``) and one row per object within the limit."""
    first_index = F.col("first_index") if "first_index" in lists.columns else F.lit(1)
    limit = F.lit(0) if item_limit is None else F.coalesce(item_limit, F.lit(0))
    parsed = lists.withColumn("_elements", parse_json_array(F.col("content")))
    elements = F.col("_elements")
    verdict = _classify_list(F.col("content"), elements) if judged else F.lit("")
    verdict_and_elements = F.array_prepend(F.coalesce(elements, F.array()), verdict)
    exploded = parsed.select(
        "*", F.posexplode(verdict_and_elements).alias("_offset", "_element")
    )
    element = F.col("_element")
    is_verdict = F.col("_offset") == 0
    index = F.col("list_index")
    filtered = exploded.withColumn(
        "list_index", first_index + F.col("_offset") - 1
    ).where(is_verdict | is_object(element) & ((limit <= 0) | (index <= limit)))
    # One file may contain a large share of all entries, so repartition before parsing them to avoid skew.
    entry = F.from_json(F.when(~is_verdict, element), _ENTRY_SCHEMA)
    entries = filtered.repartition("list_id", "list_index").withColumn("_entry", entry)
    fields = (
        null_to_empty(F.col("_entry")[key]).alias(name)
        for name, key in LIST_JSON_KEYS.items()
    )
    file_cols = (name for name in ("written_at", "list_path") if name in lists.columns)
    return entries.select(
        "list_id",
        "list_index",
        *fields,
        *file_cols,
        F.when(is_verdict, element).alias("verdict")
    )


def parse_list_entries(lists: DataFrame, item_limit: Column | None = None) -> DataFrame:
    """Return one row per object in each list file's JSON array, with its ``list_index`` and the five entry fields.

    Non-object elements count toward the index but produce no row. Files that are not JSON arrays and entries beyond
    a positive ``item_limit`` are dropped. A list may span several input rows, each with its own ``first_index``.
    """
    return block_filter_pushdown(
        _elements(lists, item_limit)
        .where(F.col("verdict").isNull())
        .drop("verdict", "list_path")
    )


def with_url(entries: DataFrame, base_url: str = SEARCH_PAGE) -> DataFrame:
    """Add the absolute ``url`` of each entry's page, null for entries without a link."""
    links = entries.withColumn("_link", empty_to_null(trim("link")))
    return block_filter_pushdown(
        links.withColumn("url", resolve_url(F.col("_link"), base_url)).drop("_link")
    )


def with_target(entries: DataFrame, base_url: str = SEARCH_PAGE) -> DataFrame:
    """Add the ``url`` of each entry's page and the ``source_file`` it is saved as, both null without a link."""
    url = F.col("url")
    file_name = F.when(
        url.isNotNull(),
        build_landing_file_name(F.col("case_no"), url, F.col("list_index")),
    )
    return block_filter_pushdown(
        with_url(entries, base_url).withColumn("source_file", file_name)
    )


def _item_limit(max_items: int | None) -> Column:
    return F.col("max_items") if max_items is None else F.lit(max_items)


def entries_within_limit(
    lists: DataFrame, base_url: str = SEARCH_PAGE, max_items: int | None = None
) -> DataFrame:
    """Return the entries within the item limit, with their fetch targets. ``max_items`` overrides per-list limits."""
    return with_target(parse_list_entries(lists, _item_limit(max_items)), base_url)


def entries_and_verdicts(
    lists: DataFrame, base_url: str = SEARCH_PAGE, max_items: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse each list once into its ``entries_within_limit`` and ``verdict``: ok, absent, malformed or not_array."""
    parsed = with_target(
        block_filter_pushdown(_elements(lists, _item_limit(max_items), judged=True)),
        base_url,
    )
    materialized = materialize(
        parsed.drop("case_no", "court", "judge_date", "link", "written_at")
    )
    is_entry = F.col("verdict").isNull()
    verdicts = (
        materialized.where(~is_entry)
        .drop("list_index", "url", "source_file", "list_title")
        .distinct()
    )
    return materialized.where(is_entry), verdicts


def landed_files(pages: DataFrame) -> DataFrame:
    """Return the ``source_file`` of every complete page. These do not need to be fetched again."""
    return build_inventory(pages).where("complete").select("source_file")


def build_worklist(entries: DataFrame, pages: DataFrame | None) -> DataFrame:
    """Add a ``status`` to each materialized entry: no_link, skipped if its file has landed in ``pages``, or pending."""
    entries = entries.select(
        "list_id", "list_index", "url", "source_file", "list_title"
    )
    has_link = F.isnotnull("url")
    if pages is None:
        return entries.withColumn(
            "status", first_matching_rule([(has_link, PENDING)], NO_LINK)
        )
    linked = entries.where(has_link)
    skipped = landed_files(pages).withColumn("status", F.lit(SKIPPED))
    linked_with_status = lookup(
        linked, skipped, ["source_file"], sized_by=linked
    ).fillna(PENDING, ["status"])
    return (
        entries.where(~has_link)
        .withColumn("status", F.lit(NO_LINK))
        .unionByName(linked_with_status)
    )


def _fetch_targets(lists: DataFrame, base_url: str) -> DataFrame:
    return (
        with_target(parse_list_entries(lists), base_url)
        .select("source_file", "url")
        .where(F.col("url").isNotNull())
    )


def reconcile_pages(
    lists: DataFrame, pages: DataFrame, base_url: str = SEARCH_PAGE
) -> DataFrame:
    """Classify each file name in the lists or the page directory as landed, stub, missing or unlisted.

    ``n_urls`` above 1 indicates a file name collision: different pages would overwrite each other.
    """
    listed = (
        _fetch_targets(lists, base_url)
        .groupBy("source_file")
        .agg(F.count("*").alias("n_entries"), F.count_distinct("url").alias("n_urls"))
    )
    complete = F.col("complete")
    rules = [
        (F.col("n_entries").isNull(), "unlisted"),
        (complete.isNull(), "missing"),
        (complete, "landed"),
    ]
    joined = listed.join(build_inventory(pages), "source_file", "full")
    return joined.select(
        "source_file",
        first_matching_rule(rules, "stub").alias("state"),
        "n_entries",
        "n_urls",
    ).fillna(0)


def find_duplicate_fetches(
    lists: DataFrame, pages: DataFrame, base_url: str = SEARCH_PAGE
) -> DataFrame:
    """Find URLs landed under multiple file names, with the latest file and the total bytes of the other copies."""
    files = lookup(
        _fetch_targets(lists, base_url).distinct(),
        build_inventory(pages).where("complete"),
        ["source_file"],
        "inner",
    )
    url_stats = files.groupBy("url").agg(
        F.count("*").alias("n_files"),
        F.min(
            F.struct(descending_time_key("landed_at"), "source_file", "n_bytes")
        ).alias("newest"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return url_stats.where(F.col("n_files") > 1).select(
        "url",
        "n_files",
        F.col("newest.source_file").alias("keep_file"),
        (F.col("n_bytes") - F.col("newest.n_bytes")).alias("spare_bytes"),
    )


def find_mismatched_pages(
    lists: DataFrame, pages: DataFrame, base_url: str = SEARCH_PAGE
) -> DataFrame:
    """Find entries whose page does not match them but counts as landed, and so is never fetched again.

    The ``problem`` is no_decision if the page has neither a case number nor a court (e.g. a long access-check page),
    and other_case if its case number differs from the entry's in year, court, procedure type or serial number. Any
    other difference is a mangled_number: the page may be correct, and the case number should be fixed in the list.
    """
    landed = (
        with_size(pages)
        .where(is_complete(F.col("n_bytes")))
        .select("source_file", "content")
    )
    page_fields = extract_page_parts(landed).select(
        "source_file",
        F.col("case_no").alias("page_case_no"),
        (F.concat("case_no", "court") == "").alias("is_blank"),
    )
    entries = with_target(parse_list_entries(lists), base_url).select(
        "list_id", "list_index", "url", "source_file", "case_no"
    )
    entry_case_no = F.col("case_no")
    page_case_no = F.col("page_case_no")
    problem = first_matching_rule(
        [
            (F.col("is_blank"), "no_decision"),
            (
                build_case_key(entry_case_no) != build_case_key(page_case_no),
                "other_case",
            ),
            (
                normalize_case_number(entry_case_no)
                != normalize_case_number(page_case_no),
                "mangled_number",
            ),
        ]
    )
    classified = lookup(entries, page_fields, ["source_file"], "inner").select(
        *entries.columns, "page_case_no", problem.alias("problem")
    )
    return classified.where(F.col("problem").isNotNull())
