"""Parse landed HTML files into text, metadata and the preview table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.case_numbers import (
    extract_first_case_number,
    with_wide_brackets,
)
from docketry.functions.rules import extract_claim_snippet, extract_judgment_date
from docketry.functions.text import (
    count_occurrences,
    first_matching_rule,
    matches_glob,
    empty_to_null,
)
from docketry.operators.groups import hash_prefixed_keys, descending_time_key
from docketry.operators.markup import CONTAINERS, WHOLE_DOCUMENT, parse_markup
from docketry.plans.extraction import (
    with_numbers_as_text,
    with_province,
    with_rule_fields,
)
from docketry.schema import PREVIEW_COLUMNS, TARGET_TERM

# A saved file of at most this many bytes is a stub, such as an access check, and is fetched again.
STUB_BYTES = 500

# The parser's default glob, and a broader one matching any page file, including manually saved ones.
HTML_FILES = "*.html"
ALL_PAGE_FILES = "**/*.[hH][tT][mM]{,[lL]}"

# Container selectors for all known page layouts, in priority order.
ALL_CONTAINERS = (".PDF_box", "#content", "#Content", ".detail", "body")


def is_parsable(source_file: Column, pattern: str = HTML_FILES) -> Column:
    """Check whether a file matches the parser's glob: by default, .html files directly in the page directory."""
    return matches_glob(source_file, pattern)


def is_complete(n_bytes: Column) -> Column:
    """Check whether a file is larger than ``STUB_BYTES``. A null size counts as incomplete."""
    return F.coalesce(n_bytes > STUB_BYTES, F.lit(False))


def with_size(pages: DataFrame) -> DataFrame:
    """Add ``n_bytes`` if missing. Some stores persist it to avoid reading the content."""
    return (
        pages
        if "n_bytes" in pages.columns
        else pages.withColumn("n_bytes", F.octet_length("content").cast("long"))
    )


def with_digest(pages: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` of each readable file, unless the store already provides it."""
    return (
        pages
        if "digest" in pages.columns
        else pages.withColumn("digest", F.sha2("content", 256))
    )


def build_inventory(pages: DataFrame) -> DataFrame:
    """Replace each file's content with its size and the ``complete`` and ``parsable`` flags."""
    flags = {
        "complete": is_complete(F.col("n_bytes")),
        "parsable": is_parsable(F.col("source_file")),
    }
    return with_size(pages).withColumns(flags).drop("content")


def _decode_html(pages: DataFrame, pattern: str = HTML_FILES) -> DataFrame:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    html = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return (
        pages.where(is_parsable(F.col("source_file"), pattern))
        .withColumn("html", html)
        .drop("content")
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Decode readable HTML files, replacing invalid UTF-8 with U+FFFD and normalizing line endings to LF."""
    return _decode_html(pages.where(F.col("content").isNotNull())).select(
        "source_file",
        "html",
        F.length("html").alias("n_chars"),
        count_occurrences(F.col("html"), "\N{REPLACEMENT CHARACTER}").alias(
            "n_replaced"
        ),
    )


def _extract_parts(
    pages: DataFrame, containers: Sequence[str], pattern: str = HTML_FILES
) -> DataFrame:
    case_no = F.coalesce(
        empty_to_null("marked_case_no"), extract_first_case_number(F.col("main_text"))
    )
    return (
        parse_markup(_decode_html(pages, pattern), containers)
        .withColumn("case_no", case_no)
        .drop("marked_case_no")
    )


def extract_page_parts(
    pages: DataFrame, containers: Sequence[str] = CONTAINERS
) -> DataFrame:
    """Extract the container, main text, case number, cause, court and title from each readable HTML file.

    If the markup has no case number, fall back to the first one in the main text.
    """
    return _extract_parts(pages.where(F.col("content").isNotNull()), containers)


def parse_pages(
    pages: DataFrame,
    provinces: DataFrame | None = None,
    term: str = TARGET_TERM,
    containers: Sequence[str] = CONTAINERS,
    pattern: str = HTML_FILES,
) -> DataFrame:
    """Build the all-string preview table, passing through extra ``pages`` columns. Unreadable files get a blank row."""
    parts = _extract_parts(pages, containers, pattern).withColumnRenamed(
        "main_text", "body"
    )
    fields = (
        with_rule_fields(parts, term)
        .withColumn("raw_amount_snippet", extract_claim_snippet(F.col("body")))
        .drop("body")
    )
    formatted = with_province(with_numbers_as_text(fields), provinces)
    is_readable = F.col("parse_error").isNull()
    extracted_columns = [
        name for name in PREVIEW_COLUMNS if name not in ("source_file", "parse_error")
    ]
    passthrough_columns = [
        name for name in pages.columns if name not in ("source_file", "content")
    ]
    preview = formatted.withColumns(
        {
            name: F.when(is_readable, F.col(name)).otherwise("")
            for name in extracted_columns
        }
    )
    return preview.select(*PREVIEW_COLUMNS, *passthrough_columns)


def extract_decisions(
    pages: DataFrame,
    containers: Sequence[str] = ALL_CONTAINERS,
    pattern: str = ALL_PAGE_FILES,
) -> DataFrame:
    """Extract a decision from each matching file. Unusable files get a ``reason``: unreadable or no_case_number."""
    rejection_rules = [
        (F.isnotnull("parse_error"), "unreadable"),
        (F.col("case_no") == "", "no_case_number"),
    ]
    return _extract_parts(
        pages.select("source_file", "content", "landed_at"), containers, pattern
    ).select(
        with_wide_brackets(F.col("case_no")).alias("case_no"),
        "source_file",
        "cause",
        "court",
        "doc_title",
        extract_judgment_date(F.col("main_text")).alias("judge_date"),
        F.col("main_text").alias("body"),
        "landed_at",
        first_matching_rule(rejection_rules).alias("reason"),
    )


def deduplicate_case_texts(decisions: DataFrame) -> DataFrame:
    """Keep one usable ``extract_decisions`` row per case, with the number of candidates as ``n_files``.

    Prefer the longest body, then the latest ``landed_at``, then the file name that sorts first.
    """
    sort_key = F.struct(
        -F.length("body"), descending_time_key("landed_at"), "source_file"
    )
    row = F.struct(*decisions.drop("landed_at", "reason").columns)
    by_case = decisions.where(F.isnull("reason")).groupBy(
        *hash_prefixed_keys("case_no")
    )
    return by_case.agg(
        F.min_by(row, sort_key).alias("row"), F.count("*").alias("n_files")
    ).select("row.*", "n_files")


def layout_drift(pages: DataFrame, containers: Sequence[str] = CONTAINERS) -> DataFrame:
    """Count the pages using each container and missing each metadata field, per week of ``landed_at``.

    A sudden change in either count indicates that the site has changed its layout.
    """
    container_names = [
        *(selector.lstrip(".#") for selector in containers),
        WHOLE_DOCUMENT,
    ]
    missing_field_metrics = {
        "n_no_case_no": "case_no",
        "n_no_cause": "cause",
        "n_no_court": "court",
        "n_no_title": "doc_title",
    }
    week_start = F.trunc(F.to_date("landed_at"), "week").alias("week_start")
    return (
        extract_page_parts(
            pages.select("source_file", "content", week_start), containers
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_pages"),
            *(
                F.count_if(F.col("container") == name).alias(f"n_{name.lower()}")
                for name in container_names
            ),
            *(
                F.count_if(F.col(column) == "").alias(name)
                for name, column in missing_field_metrics.items()
            ),
        )
    )
