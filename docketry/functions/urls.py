"""Resolve detail page URLs and build file names for downloaded pages."""

from urllib.parse import urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.functions.text import first_matching_rule, empty_to_null, trim

# The query parameter that identifies a document on the source site.
DOCUMENT_PARAMETER = "docId"

# Characters that are invalid in file names, and the maximum lengths of the case number and hash in a file name.
UNSAFE_FILE_NAME_PATTERN = r'[\\/:*?"<>|\n\r\t]'
NAME_LENGTH, HASH_LENGTH = 180, 24


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of an absolute path; extra ``..`` segments stop at the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return first_matching_rule(
            [(segment == ".", acc), (segment == "..", parent)],
            F.concat(acc, F.lit("/"), segment),
        )

    # A path ending in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), F.lit("/([^/]*)"), 1
    )
    return F.aggregate(segments, F.lit(""), apply_segment)


def resolve_url(link: Column, base_url: str) -> Column:
    """Resolve a link against ``base_url`` per RFC 3986, without percent-encoding or decoding.

    Links that start with ``http`` or have their own scheme are returned unchanged, and ``//host`` inherits only the
    base scheme. Consecutive slashes in a relative path are collapsed.
    """
    base = urlsplit(base_url)
    if not (base.scheme and base.netloc):
        raise InvalidConfigError(f"The base URL must be absolute: {base_url!r}")
    origin = f"{base.scheme}://{base.netloc}"
    base_dir = base.path.rpartition("/")[0] + "/"

    def extract_part(group: int) -> Column:
        return F.regexp_extract(link, r"(?s)\A([^?#]*)(.*)", group)

    path = extract_part(1)
    query_and_fragment = extract_part(2)
    abs_path = F.when(link.startswith("/"), path).otherwise(
        F.regexp_replace(F.concat(F.lit(base_dir), path), "//+", "/")
    )
    resolved_url = F.concat(
        F.lit(origin), _remove_dot_segments(abs_path), query_and_fragment
    )
    rules = [
        (link.rlike(r"\A(?:http|[A-Za-z][A-Za-z0-9+.-]*:)"), link),
        (link.startswith("//"), F.concat(F.lit(f"{base.scheme}:"), link)),
        (link.startswith("?"), F.concat(F.lit(origin + base.path), link)),
        (
            link.startswith("#") | (link == ""),
            F.concat(F.lit(base_url.partition("#")[0]), link),
        ),
    ]
    return first_matching_rule(rules, resolved_url)


def extract_document_token(url: Column) -> Column:
    """Return the first non-empty document token in the URL's query string, decoded as form data, or null."""
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    encoded = empty_to_null(
        F.regexp_extract(query, rf"(?:\A|&){DOCUMENT_PARAMETER}=([^&]+)", 1)
    )
    # Escape percent signs that do not start a valid escape sequence, so that decoding preserves them.
    return F.url_decode(F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"))


def build_landing_file_name(case_no: Column, url: Column, list_index: Column) -> Column:
    """Build the file name for a list entry's page from its case number, falling back to document token, then URL.

    Both fallbacks depend on the list index, so reordering the list changes the file name for the same page.
    """

    def hash_text(text: Column) -> Column:
        return F.substring(F.sha2(text, 256), 1, HASH_LENGTH)

    stem = F.coalesce(
        F.regexp_replace(
            F.substring(empty_to_null(trim(case_no)), 1, NAME_LENGTH),
            UNSAFE_FILE_NAME_PATTERN,
            "_",
        ),
        F.concat(
            F.lit("doc_"),
            hash_text(
                F.concat(
                    list_index.cast("string"), F.lit(":"), extract_document_token(url)
                )
            ),
        ),
        F.concat(F.format_string("item_%04d_", list_index), hash_text(url)),
    )
    return F.concat(stem, F.lit(".html"))
