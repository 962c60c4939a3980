"""Backfill a case's missing cause, court and province from other data about the case. No values are guessed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.case_numbers import with_wide_brackets
from docketry.functions.cells import MISSING_MARKERS
from docketry.functions.text import first_matching_rule, trim
from docketry.operators.dictionary import find_best_matches
from docketry.operators.groups import (
    first_per_key,
    hash_prefixed_keys,
    lookup,
    descending_time_key,
)
from docketry.plans.cases import CASE_COLUMNS, case_key, current_cases
from docketry.plans.listing import COURT_WORD, POSITION_COLUMNS, with_list_fields
from docketry.schema import PLACEHOLDER_CAUSE
from docketry.sources.storage import Scratch

FILLED = "cause", "court", "province"

# Provenance labels: the case's latest row, another of its rows, its title, the result lists, its court's name.
OWN = "own"
EXPORT = "export"
TITLE = "title"
LIST = "list"
COURT = "court"

# Values treated as null after trimming.
_MISSING_VALUES = "", "NaT", PLACEHOLDER_CAUSE, *MISSING_MARKERS


def _trim_to_null(name: str) -> Column:
    return F.when(~trim(name).isin(*_MISSING_VALUES), trim(name)).alias(name)


def _backfill_from_exports(cases: DataFrame) -> DataFrame:
    """Return the current cases with each field's latest non-missing value, keeping the original values in ``were``."""
    sort_key = F.struct(descending_time_key("exported_at"), "source_file")
    cleaned = cases.select(
        case_key().alias("case_key"),
        sort_key.alias("place"),
        *map(_trim_to_null, FILLED),
    )
    latest_aggs = (
        F.min_by(name, F.when(F.isnotnull(name), F.col("place"))).alias(name)
        for name in FILLED
    )
    latest_values = (
        cleaned.groupBy(*hash_prefixed_keys("case_key"))
        .agg(*latest_aggs)
        .select("case_key", *FILLED)
    )
    current = current_cases(cases).withColumn("were", F.struct(*FILLED)).drop(*FILLED)
    source_cols = {
        f"{name}_source": first_matching_rule(
            [
                (F.isnotnull(_trim_to_null(f"were.{name}")), OWN),
                (F.isnotnull(name), EXPORT),
            ]
        )
        for name in FILLED
    }
    return current.join(latest_values, "case_key").withColumns(source_cols)


def _most_frequent_courts(listing: DataFrame) -> DataFrame:
    """Return the most frequent court per case number in the result lists, breaking ties by ascending court name."""
    with_court = with_list_fields(listing).where(F.col("court").endswith(COURT_WORD))
    occurrences = with_court.select(
        *POSITION_COLUMNS,
        with_wide_brackets(F.col("case_no")).alias("case_key"),
        "court",
    ).distinct()
    court_counts = occurrences.groupBy("case_key", "court").agg(
        (-F.count("*")).alias("rarity")
    )
    return first_per_key(court_counts, ["case_key"], ["rarity", "court"])


def _province_dictionary(provinces: DataFrame, places: DataFrame | None) -> DataFrame:
    """Build the term-to-province dictionary, in which all province names take priority over place names."""

    def build_entries(df: DataFrame, term_col: str, tier: int) -> DataFrame:
        priority = F.struct(F.lit(tier).alias("tier"), "priority")
        return df.select(
            F.col(term_col).alias("term"),
            priority.alias("priority"),
            _trim_to_null("province"),
        )

    province_entries = build_entries(provinces, "province", 0)
    return (
        province_entries
        if places is None
        else province_entries.union(build_entries(places, "place", 1))
    )


def _filled(
    cases: DataFrame, name: str, join_key: str, lookup_table: DataFrame, source: str
) -> DataFrame:
    """Fill nulls in column ``name`` of the materialized cases from a lookup table. Non-null rows bypass the join."""
    missing = cases.where(F.isnull(name))
    joined = lookup(
        missing.drop(name),
        lookup_table.select(join_key, name),
        [join_key],
        sized_by=missing,
    )
    with_source = joined.withColumn(f"{name}_source", F.when(F.isnotnull(name), source))
    return cases.where(F.isnotnull(name)).unionByName(with_source)


def backfilled_cases(
    cases: DataFrame,
    listing: DataFrame,
    provinces: DataFrame,
    places: DataFrame | None,
    scratch: Scratch,
) -> DataFrame:
    """Return the current cases with cause, court and province trimmed and backfilled, each with its ``<field>_source``.

    A missing field takes the latest value from the case's other rows. Failing that, the cause is the longest known
    cause found in the title, the court comes from the result lists, and the province is derived from the court's name.
    Unresolved fields are null. The struct ``were`` holds the three original values.
    """
    exported = scratch.table(_backfill_from_exports(cases))
    is_complete = F.isnotnull("cause") & F.isnotnull("court") & F.isnotnull("province")
    rows = exported.where(~is_complete)

    causes = (
        cases.select(_trim_to_null("cause"))
        .dropna()
        .distinct()
        .withColumn("term", F.col("cause"))
    )
    cause_dictionary = causes.withColumn(
        "priority", F.struct(-F.length("term"), "term")
    )
    cause_matches = find_best_matches(
        rows.where(F.isnull("cause")), "doc_title", cause_dictionary
    )
    rows = scratch.table(_filled(rows, "cause", "doc_title", cause_matches, TITLE))
    rows = scratch.table(
        _filled(rows, "court", "case_key", _most_frequent_courts(listing), LIST)
    )
    province_matches = find_best_matches(
        rows.where(F.isnull("province")),
        "court",
        _province_dictionary(provinces, places),
    )
    rows = exported.where(is_complete).unionByName(
        _filled(rows, "province", "court", province_matches, COURT)
    )
    return rows.select(
        "case_key",
        *CASE_COLUMNS,
        "n_files",
        *(f"{name}_source" for name in FILLED),
        "were",
    )


def filled_cells(backfilled: DataFrame) -> DataFrame:
    """Return one audit row per backfilled value, with the ``old_value``, the ``new_value`` and its ``source``."""
    changes = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("were")[name].alias("old_value"),
            F.col(name).alias("new_value"),
            F.col(f"{name}_source").alias("source"),
        )
        for name in FILLED
    )
    return backfilled.select("case_key", F.inline(F.array(*changes))).where(
        F.col("source") != OWN
    )
