"""Parse case numbers such as （2024）京01民初7号: a year in brackets, a court code, a serial number and 号."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.cells import null_if_missing
from docketry.functions.text import (
    HAN,
    WHITE_SPACE,
    keyword_window,
    empty_to_null,
    null_to_empty,
    trim,
)

# Patterns for a case number in free text and, more loosely, in a search result row, where it may span cells.
TEXT_CASE_NUMBER_PATTERN = r"(?U)[（(]\d{4}[）)][^。\n]{0,40}?号"
RESULT_ROW_CASE_NUMBER_PATTERN = r"(?U)[（(]\d{4}[）)][^\n]*?号"

# Captures the year, the court code with the proceeding type, and the serial number.
_PARTS_PATTERN = r"(?s)\A.*?（([0-9]{4})）(\p{L}[\p{L}0-9]*?[\p{L}&&[^第号]])第?0*([0-9]++)(?![\p{L}&&[^号]]).*"

# A well-formed case number and its groups' names and types. Only the supreme court has a multi-character prefix.
_WELL_FORMED_PATTERN = rf"\A（([0-9]{{4}})）((?>最高法|{HAN})[0-9]*+)({HAN}++)([0-9]{{1,18}})号((?:之{HAN}++)?)\z"
_PART_TYPES = {
    "filing_year": "int",
    "court_code": "string",
    "procedure_mark": "string",
    "serial_no": "bigint",
    "suffix": "string",
}

# An appeal cites the contested decision within APPEAL_WINDOW code points of APPEAL_KEYWORD.
APPEAL_KEYWORD, APPEAL_WINDOW = "不服", 80


def extract_first_case_number(text: Column) -> Column:
    """Return the first case number in the text verbatim, or ''."""
    return F.regexp_extract(null_to_empty(text), TEXT_CASE_NUMBER_PATTERN, 0)


def with_wide_brackets(case_no: Column) -> Column:
    """Normalize brackets to full width, since the source site uses both widths for the same case."""
    return F.replace(
        F.replace(case_no, F.lit("("), F.lit("（")), F.lit(")"), F.lit("）")
    )


def normalize_case_number(cell: Column) -> Column:
    """Normalize a case number from the case table for comparison, or return null if it is missing."""
    return with_wide_brackets(null_if_missing(trim(cell)))


def build_case_key(cell: Column) -> Column:
    """Build a canonical case key, ignoring whitespace and surrounding text; null if the cell has no case number."""
    normalized = F.regexp_replace(with_wide_brackets(cell), r"(?U)\s", "")
    return F.when(
        normalized.rlike(_PARTS_PATTERN),
        F.regexp_replace(normalized, _PARTS_PATTERN, "$1 $2 $3"),
    )


def parse_case_number(case_no: Column) -> Column:
    """Parse a case number with full-width brackets into a five-field struct, or null if it is malformed.

    （2025）京01民终1151号之二 yields 2025, 京01, 民终, 1151 and 之二. Whitespace is ignored, and digits may be full-width.
    """

    def parse_parts(normalized: Column) -> Column:
        groups = enumerate(_PART_TYPES.items(), start=1)
        fields = (
            F.regexp_extract(normalized, _WELL_FORMED_PATTERN, group)
            .cast(dtype)
            .alias(name)
            for group, (name, dtype) in groups
        )
        return F.when(normalized.rlike(_WELL_FORMED_PATTERN), F.struct(*fields))

    return F.transform(
        F.array(
            F.translate(case_no, "０１２３４５６７８９" + WHITE_SPACE, "0123456789")
        ),
        parse_parts,
    )[0]


def extract_distinct_case_numbers(text: Column) -> Column:
    """Return the distinct case numbers in the text, with full-width brackets, in order of first appearance."""
    return F.array_distinct(
        F.transform(
            F.regexp_extract_all(text, F.lit(TEXT_CASE_NUMBER_PATTERN), 0),
            with_wide_brackets,
        )
    )


def extract_appealed_case_number(text: Column) -> Column:
    """Return the case number of the decision under appeal, or null."""
    return empty_to_null(
        extract_first_case_number(keyword_window(text, APPEAL_KEYWORD, APPEAL_WINDOW))
    )
