"""Clean and parse case table cells, which are strings and may have been edited manually."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.text import first_matching_rule, empty_to_null, trim
from docketry.schema import BLANK_CATEGORY, LOST, PARTLY_WON, WON

# Missing-value markers written by spreadsheets and DataFrame libraries, matched against the entire cell.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Score of each known outcome when computing win rates.
WIN_SCORES = {WON: 1.0, PARTLY_WON: 0.5, LOST: 0.0}

# Claim amount buckets and their inclusive lower bounds in yuan. Each ends just below the next bound.
CLAIM_SEGMENTS = {
    "0–1万": 0,
    "1–5万": 10_000,
    "5–10万": 50_000,
    "10–50万": 100_000,
    "50万+": 500_000,
}

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def is_missing(cell: Column) -> Column:
    """Return whether the cell is empty or a missing-value marker; null for null input."""
    return cell.isin("", *MISSING_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when(~is_missing(cell), cell)


def to_category(cell: Column) -> Column:
    """Convert the cell to a category label, mapping all missing values to ``BLANK_CATEGORY``."""
    return F.coalesce(null_if_missing(cell), F.lit(BLANK_CATEGORY))


def null_if_infinite(number: Column) -> Column:
    """Replace positive and negative infinity with null."""
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def to_number(cell: Column) -> Column:
    """Parse a finite ASCII decimal as a double, else null. A plain cast also accepts ``12d``, ``inf`` and ``nan``."""
    return null_if_infinite(F.when(cell.rlike(_DECIMAL_PATTERN), cell).cast("double"))


def to_money(cell: Column) -> Column:
    """Parse the cell like ``to_number``, ignoring comma separators."""
    return to_number(F.replace(cell, F.lit(",")))


def to_days(cell: Column) -> Column:
    """Parse a non-negative number of days, or return null if it is invalid."""
    return empty_to_null(F.regexp_extract(trim(cell), r"\A[0-9]{1,9}\z", 0)).cast("int")


def win_score(outcome: Column) -> Column:
    """Look up the outcome in ``WIN_SCORES``, returning null for any other outcome."""
    scores = F.create_map(
        *(F.lit(part) for entry in WIN_SCORES.items() for part in entry)
    )
    return F.try_element_at(scores, trim(outcome))


def claim_segment_no(amount: Column) -> Column:
    """Return the 1-based index of the amount's bucket in ``CLAIM_SEGMENTS``, or null for negative amounts."""
    rules = [
        (amount >= lower_bound, index)
        for index, lower_bound in enumerate(CLAIM_SEGMENTS.values(), start=1)
    ]
    return first_matching_rule(rules[::-1])
