"""Extract monetary amounts from free text: a number, optionally with commas or full-width digits, followed by 元."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import (
    first_match,
    first_matching_rule,
    keyword_window,
    null_to_empty,
)

# A number is [\d，,]+\.?\d* with ASCII or full-width digits. The lookahead requires a non-zero digit, which skips
# "0元" and a bare "，元". The lookbehind and possessive quantifiers keep matching linear on long digit sequences.
_NUMBER_PATTERN = (
    r"(?=[0-9０-９，,])(?<![0-9０-９，,])(?=[0０，,]*+\.?[0０]*+[1-9１-９])"
    r"[0-9０-９，,]++(?:\.[0-9０-９]*+)?+"
)

# Group 1 captures the number. 万 means 10,000; the field extraction rules do not parse this unit.
AMOUNT_PATTERN = rf"(?U)({_NUMBER_PATTERN})\s*+元"
AMOUNT_WITH_UNIT_PATTERN = rf"(?U)({_NUMBER_PATTERN})\s*+万?元"

# Number formats. The first allows enough decimal places for any double.
_SHORTEST_DECIMAL_FORMAT = "0." + "#" * 340
_TWO_DECIMALS_FORMAT = "0.00"


def _parse_number(raw_number: Column) -> Column:
    return F.translate(raw_number, "０１２３４５６７８９，,", "0123456789").cast(
        "double"
    )


def parse_amount_with_unit(raw_amount: Column) -> Column:
    """Convert a match of ``AMOUNT_WITH_UNIT_PATTERN`` to its value in yuan."""
    number = _parse_number(first_match(raw_amount, AMOUNT_WITH_UNIT_PATTERN, 1))
    return number * F.when(raw_amount.contains("万"), 10_000.0).otherwise(1.0)


def first_amount(text: Column) -> Column:
    """Return the first positive amount written in plain yuan, or null."""
    return _parse_number(first_match(text, AMOUNT_PATTERN, 1))


def first_amount_with_unit(text: Column) -> Column:
    """Return the first positive amount, including amounts written in units of 10,000 yuan, or null."""
    return parse_amount_with_unit(first_match(text, f"({AMOUNT_WITH_UNIT_PATTERN})", 1))


def count_amounts(text: Column) -> Column:
    """Count the positive amounts written in plain yuan."""
    return F.regexp_count(null_to_empty(text), F.lit(AMOUNT_PATTERN))


def amount_after_keyword(
    text: Column, windows: Mapping[str, int], with_unit: bool = False
) -> Column:
    """Return the first amount found. ``windows`` maps keywords, in priority order, to search window lengths."""
    extract = first_amount_with_unit if with_unit else first_amount
    return F.coalesce(
        *(
            extract(keyword_window(text, keyword, length))
            for keyword, length in windows.items()
        )
    )


def keyword_before_amount(text: Column, windows: Mapping[str, int]) -> Column:
    """Return the keyword whose window produced the result of ``amount_after_keyword``, or null."""
    return first_matching_rule(
        [
            (keyword_window(text, keyword, length).rlike(AMOUNT_PATTERN), keyword)
            for keyword, length in windows.items()
        ]
    )


def amount_text(amount: Column) -> Column:
    """Format the amount as the shortest plain decimal, or '' for null. A string cast could use scientific notation."""
    return null_to_empty(
        F.call_function("format_number", amount, F.lit(_SHORTEST_DECIMAL_FORMAT))
    )


def rate_text(numerator: Column, denominator: Column) -> Column:
    """Format the ratio with exactly two decimal places, or '' if it is undefined.

    ``format_number`` rounds the double's exact binary value, so 2.675 becomes 2.67, as in C and Python.
    """
    return null_to_empty(
        F.call_function(
            "format_number",
            F.try_divide(numerator, denominator),
            F.lit(_TWO_DECIMALS_FORMAT),
        )
    )
