"""Maintenance of the append-only case table: latest rows, version history, upserts and data quality checks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.case_numbers import parse_case_number, normalize_case_number
from docketry.functions.cells import (
    to_category,
    is_missing,
    null_if_missing,
    to_money,
    to_number,
    win_score,
)
from docketry.functions.text import first_matching_rule, null_to_empty, trim
from docketry.operators.bloom import apply_bloom_filter
from docketry.operators.dictionary import find_best_matches, with_membership
from docketry.operators.groups import (
    KEY_HASH,
    first_per_key,
    find_skewed_key_hashes,
    hash_prefixed_keys,
    last_per_key,
    descending_time_key,
)
from docketry.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    previous_value,
    sum_before,
)
from docketry.plans.exporting import clean_columns, parse_failed
from docketry.schema import (
    FIELDS,
    LAWYER,
    LAY_AGENT,
    NO,
    NO_AGENT,
    OUTCOMES,
    UNDETERMINED,
    YES,
)
from docketry.sources.storage import materialize

VALUE_COLUMNS = (*FIELDS, "doc_title")
CASE_COLUMNS = (*FIELDS, "source_file", "doc_title", "exported_at")

# Values the parser can produce, as full-match regex patterns or lists of allowed labels.
_POSITIVE_AMOUNT = r"(?=[0.]*[1-9])[0-9]+(\.[0-9]+)?"
VALID_PATTERNS = {
    "claim_amount": _POSITIVE_AMOUNT,
    "judgment_amount": _POSITIVE_AMOUNT,
    "support_rate": r"[0-9]+\.[0-9]{2}",
    "trial_days": "-?[0-9]+",
}
VALID_LABELS = {
    "outcome": OUTCOMES,
    "defendant_absent": (YES, NO, UNDETERMINED),
    "term_efficacy": (YES, NO),
    "plaintiff_agent": (LAWYER, LAY_AGENT, NO_AGENT, UNDETERMINED),
    "public_notice": (YES, NO),
}

# The Bloom filter for a parser run is always sized for this many files, which keeps its broadcast to a few MB.
_BLOOM_FILTER_SIZE = 100_000

# Above this many files, the filter's false positive rate is too high.
_MAX_FILES_IN_FILTER = 20 * _BLOOM_FILTER_SIZE


def cast_case_fields(cases: DataFrame) -> DataFrame:
    """Convert each row's raw fields to the typed values used for statistics."""
    return cases.select(
        "source_file",
        "exported_at",
        to_category(F.col("cause")).alias("cause"),
        to_category(F.col("province")).alias("province"),
        to_money(F.col("claim_amount")).alias("claim_amount"),
        to_number(F.col("support_rate")).alias("support_rate"),
        win_score(F.col("outcome")).alias("win_score"),
    )


def latest_exports(
    cases: DataFrame, *columns: Column | str, keep_hash: bool = False
) -> DataFrame:
    """Return the latest row per file, selecting only ``source_file``, ``exported_at`` and ``columns`` to shuffle."""
    exports = cases.select("source_file", "exported_at", *columns)
    return last_per_key(exports, ["source_file"], ["exported_at"], keep_hash)


def latest_parses(
    preview: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, keep_hash: bool = False
) -> DataFrame:
    """Return the latest successfully parsed row per file, cleaned, with ``source_file`` and ``parsed_at``."""
    successful_parses = preview.where(~parse_failed()).select(
        "source_file", *columns, "parsed_at"
    )
    return clean_columns(
        last_per_key(successful_parses, ["source_file"], ["parsed_at"], keep_hash),
        columns,
    )


def case_key() -> Column:
    """Build the key that identifies a case: its normalized case number, falling back to its source file."""
    return F.coalesce(
        normalize_case_number(F.col("case_no")),
        F.concat_ws(":", F.lit("file"), "source_file"),
    )


def _latest_per_case(cases: DataFrame, columns: Sequence[str]) -> DataFrame:
    # Both aggregations share a grouping key prefix, so they need only one sort.
    per_file = (
        cases.withColumn("case_key", case_key())
        .groupBy(*hash_prefixed_keys("case_key"), "source_file")
        .agg(
            F.max_by(F.struct(*columns), F.struct("exported_at")).alias("row"),
            F.max("exported_at").alias("exported_at"),
        )
    )
    latest_row = F.min_by(
        "row", F.struct(descending_time_key("exported_at"), "source_file")
    ).alias("row")
    per_case = per_file.groupBy(KEY_HASH, "case_key").agg(
        latest_row, F.count("*").alias("n_files")
    )
    return per_case.select("case_key", "row.*", "n_files")


def current_cases(cases: DataFrame, columns: Sequence[str] = CASE_COLUMNS) -> DataFrame:
    """Return ``columns`` from the latest row per normalized case number, or per file if the number is missing.

    A single shuffle by case also covers the per-file aggregation. Skewed cases, with too many rows for one task,
    bypass that shuffle and are aggregated per file across many tasks.
    """
    key_hash = F.xxhash64(case_key())
    skewed_hashes = find_skewed_key_hashes(
        cases.withColumn("case_key", case_key()), ["case_key"]
    )
    if not skewed_hashes:
        return _latest_per_case(cases.repartition(key_hash), columns)
    non_skewed = cases.where(~key_hash.isin(skewed_hashes))
    skewed = cases.where(key_hash.isin(skewed_hashes))
    return _latest_per_case(non_skewed.repartition(key_hash), columns).union(
        _latest_per_case(skewed, columns)
    )


def parse_case_numbers(cases: DataFrame) -> DataFrame:
    """Return each distinct ``case_key`` with its ``parse_case_number`` fields, null unless it is a valid number."""
    keys = cases.select(case_key().alias("case_key")).distinct()
    return keys.select(
        "case_key", F.inline(F.array(parse_case_number(F.col("case_key"))))
    )


def history(cases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a file's consecutive exports with the same 13 field values."""
    fields, one = F.col("fields"), F.lit(1)
    field_values = F.struct(*(null_to_empty(name).alias(name) for name in FIELDS))
    exports = cases.select("source_file", "exported_at", field_values.alias("fields"))
    versions = (
        OrderedGroups.of(
            exports, ["source_file"], ["exported_at"], sized_by=cases, drop_copies=True
        )
        .measure(
            fields_before=previous_value(fields),
            exports_before=sum_before(one),
            all_exports=group_sum(one),
        )
        .where(~fields.eqNullSafe(F.col("fields_before")))
        .measure(
            versions_before=sum_before(one),
            next=following(F.struct("exported_at", "exports_before")),
        )
        .rows()
    )
    return versions.select(
        "source_file",
        (F.col("versions_before") + 1).cast("int").alias("version_no"),
        F.col("exported_at").alias("valid_from"),
        F.col("next.exported_at").alias("valid_to"),
        (
            F.coalesce("next.exports_before", "all_exports") - F.col("exports_before")
        ).alias("n_exports"),
        "fields.*",
    )


def get_upsert_changes(stored: DataFrame, preview: DataFrame) -> DataFrame:
    """Return the parsed rows to upsert: ``inserted`` for new files, ``updated`` if newer than the stored row."""
    incoming = latest_parses(preview).withColumnRenamed("parsed_at", "as_of")
    existing = stored.select("source_file", F.col("as_of").alias("stored_as_of"))
    rules = [
        (F.col("stored_as_of").isNull(), "inserted"),
        (F.col("as_of") > F.col("stored_as_of"), "updated"),
    ]
    classified = incoming.join(existing, "source_file", "left").select(
        *incoming.columns, first_matching_rule(rules).alias("merge_action")
    )
    return classified.where(F.col("merge_action").isNotNull())


def _counts_per_field(build_conditions: Callable[[str], dict[str, Column]]) -> Column:
    """Build an aggregate with a struct for each of the 13 fields: its name and the row count for each condition."""

    def build_counts(field: str) -> Column:
        counters = (
            F.count_if(condition).alias(name)
            for name, condition in build_conditions(field).items()
        )
        return F.struct(F.lit(field).alias("field_name"), *counters)

    return F.array(*map(build_counts, FIELDS))


def _prefilter_parsed_cases(cases: DataFrame, preview: DataFrame) -> DataFrame:
    """Bloom-filter stored rows to files that may have parsed successfully, unless the run is too large to benefit."""
    parsed = preview.where(~parse_failed())
    n_parsed, n_stored = (
        df.agg(F.approx_count_distinct("source_file")).first()[0]
        for df in (parsed, cases)
    )
    if n_parsed > min(n_stored // 2, _MAX_FILES_IN_FILTER):
        return cases
    return apply_bloom_filter(
        cases, parsed, F.xxhash64("source_file"), _BLOOM_FILTER_SIZE
    )


def reparse_diff(cases: DataFrame, preview: DataFrame) -> DataFrame:
    """Count, per field, the stored files whose value a parser run would keep, fill, clear or change."""

    def build_diff_conditions(field: str) -> dict[str, Column]:
        old, new = F.col(field), F.col("new")[field]
        differs = old != new
        return {
            "n_same": ~differs,
            "n_filled": differs & (old == ""),
            "n_emptied": differs & (new == ""),
            "n_changed": differs & (old != "") & (new != ""),
        }

    join_keys = [KEY_HASH, "source_file"]
    parsed = latest_parses(preview, FIELDS, keep_hash=True).select(
        *join_keys, F.struct(*FIELDS).alias("new")
    )
    stored = latest_exports(
        _prefilter_parsed_cases(cases, preview), *FIELDS, keep_hash=True
    )
    joined = clean_columns(stored.join(parsed, join_keys), FIELDS)
    return joined.agg(_counts_per_field(build_diff_conditions).alias("fields")).select(
        F.inline("fields")
    )


def compute_completeness(cases: DataFrame) -> DataFrame:
    """Count missing and undetermined values per export date and field, and compute the share of known values."""

    def build_checks(field: str) -> dict[str, Column]:
        return {
            "n_missing": is_missing(F.col(field)),
            "n_undetermined": F.col(field) == UNDETERMINED,
        }

    trimmed = cases.select(
        F.to_date("exported_at").alias("export_date"),
        *(trim(name).alias(name) for name in FIELDS),
    )
    daily = trimmed.groupBy("export_date").agg(
        F.count("*").alias("n_rows"), _counts_per_field(build_checks).alias("fields")
    )
    known_share = (
        F.col("n_rows") - F.col("n_missing") - F.col("n_undetermined")
    ) / F.col("n_rows")
    return daily.select("export_date", "n_rows", F.inline("fields")).select(
        "export_date",
        "field_name",
        "n_rows",
        "n_missing",
        "n_undetermined",
        known_share.alias("known_share"),
    )


def with_failing_fields(cases: DataFrame, provinces: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``failing_fields``, the fields with values the parser could not have produced."""
    checked_fields = (*VALID_PATTERNS, *VALID_LABELS, "province")
    deduplicated = first_per_key(cases, ["source_file", "exported_at"], ["exported_at"])
    df = deduplicated.withColumns({f"_{name}": trim(name) for name in checked_fields})
    df = with_membership(
        df, "_province", provinces.withColumnRenamed("province", "term"), "_is_province"
    )
    is_valid = (
        {
            name: F.col(f"_{name}").rlike(rf"\A(?:{pattern})\z")
            for name, pattern in VALID_PATTERNS.items()
        }
        | {
            name: F.col(f"_{name}").isin(*labels)
            for name, labels in VALID_LABELS.items()
        }
        | {"province": F.col("_is_province")}
    )
    failures = (
        F.when(is_missing(F.col(f"_{name}")) | is_valid[name], "").otherwise(name)
        for name in checked_fields
    )
    return df.select(
        *cases.columns, F.array_remove(F.array(*failures), "").alias("failing_fields")
    )


def failing_cells(quarantined: DataFrame) -> DataFrame:
    """Explode the output of ``with_failing_fields`` into one row per failing field, with its raw value."""
    raw_value = first_matching_rule(
        [(F.col("field_name") == name, F.col(name)) for name in FIELDS]
    )
    exploded = quarantined.withColumn("field_name", F.explode("failing_fields"))
    return exploded.select(
        "source_file", "exported_at", "field_name", raw_value.alias("cell")
    )


def province_repairs(cases: DataFrame, places: DataFrame) -> DataFrame:
    """For each court with rows missing a province, look up the best-ranked place in its name and its province."""
    missing_by_court = cases.where(is_missing(trim("province"))).groupBy(
        null_if_missing(trim("court")).alias("court")
    )
    courts = materialize(
        missing_by_court.agg(F.count("*").alias("n_rows")).where(
            F.col("court").isNotNull()
        )
    )
    matches = find_best_matches(
        courts, "court", places.withColumnRenamed("place", "term")
    )
    return courts.join(matches, "court", "left").select(
        "court", F.col("term").alias("place"), "province", "n_rows"
    )
