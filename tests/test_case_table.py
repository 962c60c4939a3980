"""Test the case table plans on synthetic rows with nulls, duplicates and skewed keys."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.plans import cases, release
from docketry.schema import FIELDS
from tests.support import (
    collect_broadcast_columns,
    collect_exchanges,
    executed_plan,
    create_df,
    settings,
)


def at(hour: int | None) -> datetime | None:
    return None if hour is None else datetime(2026, 7, 1, hour)


def make_export_row(name: str | None, hour: int | None = 0, **cells) -> dict:
    return {"source_file": name, "exported_at": at(hour)} | cells


@pytest.mark.parametrize("max_rows", ["1", "4", "100000"])
def test_current_cases_handles_null_files_timestamps_and_case_numbers(spark, max_rows):
    rows = [
        *(
            make_export_row(name, hour, case_no="(1)")
            for name, hour in [("a", None), ("a", 1), ("c", 2), ("b", 2)]
        ),
        *(
            make_export_row(name, hour, case_no="undated")
            for name, hour in [("a", 1), ("b", None)]
        ),
        *(make_export_row(name, 1, case_no="unnamed") for name in ("a", None)),
        make_export_row("d", 1, case_no=" "),
        make_export_row("e", 2, case_no="file:d"),
        make_export_row(None, None),
    ]
    with settings(spark, {"spark.docketry.maxGroupRows": max_rows}):
        current_df = cases.current_cases(
            create_df(spark, "case_rows", rows * 2), ["source_file", "exported_at"]
        )
    assert sorted(current_df.collect()) == [
        ("file", None, None, 1),
        ("file:d", "e", at(2), 2),
        ("undated", "b", None, 2),
        ("unnamed", None, at(1), 2),
        ("（1）", "b", at(2), 3),
    ]


def test_skewed_case_is_partitioned_by_file_and_rows_are_shuffled_once(
    spark, as_if_large
):
    rows = [
        make_export_row(f"{n:04}", case_no="large" if n % 5 == 0 else str(n))
        for n in range(1000)
    ]
    current_df = cases.current_cases(
        create_df(spark, "case_rows", rows), ["source_file"]
    )
    n_partial_aggs, n_by_file, n_by_case = sorted(
        exchange.n_rows for exchange in collect_exchanges(current_df)
    )
    assert n_partial_aggs == 4 and n_by_file == 200 and n_by_case == 800
    assert (
        current_df.where("n_files > 1").collect() == [("large", "0000", 200)]
        and current_df.count() == 801
    )


@pytest.mark.parametrize("max_rows", ["1", "3", "100000"])
def test_anonymize_cases_returns_one_row_per_case_with_nulls_and_duplicates(
    spark, max_rows
):
    case_fields = [
        *7 * [{}],
        *3
        * [
            {
                "cause": "N/A",
                "province": "",
                "claim_amount": "-1",
                "outcome": " 败诉",
                "term_efficacy": "?",
            }
        ],
        *(
            {"cause": "借", "province": province, "claim_amount": "10,000"}
            for province in ("京", None)
        ),
        *({"cause": cause, "claim_amount": "0"} for cause in ("借", None)),
        {"claim_amount": "1e9"},
    ]
    rows = [
        make_export_row(str(n) if n else None, 1, **fields)
        for n, fields in enumerate(case_fields)
    ]
    stale_row = make_export_row("1", 0, cause="借", claim_amount="1e9")
    with settings(spark, {"spark.docketry.maxGroupRows": max_rows}):
        anonymized_df = release.anonymize_cases(
            create_df(spark, "case_rows", [*rows, stale_row, *rows]), k=2
        )
    assert Counter(map(tuple, anonymized_df.collect())) == {
        ("(空)", "(空)", "(空)", "(空)", "(空)", 0): 7,
        ("(空)", "(空)", "(空)", "败诉", "(空)", 0): 3,
        ("借", None, "1–5万", "(空)", "(空)", 1): 2,
        (None, None, "0–1万", "(空)", "(空)", 2): 2,
        (None, None, "50万+", "(空)", "(空)", None): 1,
    }


def test_anonymize_cases_shuffles_counts_and_splits_large_group_across_partitions(
    spark,
):
    cases_df = create_df(
        spark, "case_rows", [make_export_row(str(n), cause="借") for n in range(1000)]
    )
    with settings(spark, {"spark.docketry.maxGroupRows": "100"}):
        anonymized_df = release.anonymize_cases(cases_df)
    assert max(exchange.n_rows for exchange in collect_exchanges(anonymized_df)) == 10
    assert not any(
        "cause" in columns for columns in collect_broadcast_columns(anonymized_df)
    )
    assert [
        row["count"]
        for row in anonymized_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [100] * 10


def parsed(name: str | None, hour: int | None = 0, **cells) -> dict:
    return {"source_file": name, "parsed_at": at(hour)} | cells


def run_reparse_diff(
    spark, stored_rows: list[dict], parsed_rows: list[dict]
) -> DataFrame:
    return cases.reparse_diff(
        create_df(spark, "case_rows", stored_rows),
        create_df(spark, "preview_rows", parsed_rows),
    )


@pytest.mark.parametrize("n_unparsed", [0, 100])
def test_reparse_diff_handles_nulls_duplicates_and_unmatched_files(
    spark, as_if_large, n_unparsed
):
    stored_rows = [
        *(
            make_export_row("a", hour, cause=cause)
            for hour, cause in [(None, "租"), (1, "旧"), (2, "借")]
        ),
        make_export_row("undated", None, cause="借"),
        make_export_row("", cause="None"),
        *(make_export_row(name, cause="旧") for name in ("b", "c", "failed", None)),
        *(make_export_row(str(n)) for n in range(n_unparsed)),
    ]
    parsed_rows = [
        *(
            parsed("a", hour, cause=cause)
            for hour, cause in [(None, "租"), (0, "　借")]
        ),
        parsed("undated", None),
        *(
            parsed(name, cause="新", parse_error="")
            for name in ("", "b", "C", "c ", None)
        ),
        *(
            parsed(name, 5, cause="新", parse_error="unreadable")
            for name in ("a", "failed")
        ),
    ]
    counts = {
        row.field_name: row[1:]
        for row in run_reparse_diff(spark, stored_rows * 2, parsed_rows * 2).collect()
    }
    assert counts == dict.fromkeys(FIELDS, (4, 0, 0, 0)) | {"cause": (1, 1, 1, 1)}
    for one_sided_diff_df in (
        run_reparse_diff(spark, stored_rows, []),
        run_reparse_diff(spark, [], parsed_rows),
    ):
        assert one_sided_diff_df.collect() == [(name, 0, 0, 0, 0) for name in FIELDS]


def test_reparse_diff_shuffles_each_side_once_and_reduces_hot_key_before_shuffle(
    spark, as_if_large
):
    names = ["frequent" if n % 5 == 0 else str(n) for n in range(1000)]
    diff_df = run_reparse_diff(
        spark,
        [make_export_row(name) for name in names],
        [parsed(name) for name in names],
    )
    shuffle_sizes = [
        exchange.n_rows
        for exchange in collect_exchanges(diff_df)
        if "source_file" in exchange.columns
    ]
    assert (
        len(shuffle_sizes) == 2
        and max(shuffle_sizes) <= 800 + spark.sparkContext.defaultParallelism
    )
    assert executed_plan(diff_df).count(
        "Sort ["
    ) == 4 and not collect_broadcast_columns(diff_df)
    assert {row.n_same for row in diff_df.collect()} == {801}


def test_reparse_diff_filters_unparsed_files_before_shuffle(spark, as_if_large):
    parsed_rows = [
        parsed(str(n), parse_error="unreadable" if n >= 50 else None)
        for n in range(200)
    ]
    diff_df = run_reparse_diff(
        spark, [make_export_row(str(n)) for n in range(1000)], parsed_rows
    )
    assert max(exchange.n_rows for exchange in collect_exchanges(diff_df)) < 60
    assert {row.n_same for row in diff_df.collect()} == {50}


def test_large_reparse_diff_is_exact_with_bounded_filter_size(spark, as_if_large):
    def create_range_df(table_name: str, row: dict, start: int, end: int) -> DataFrame:
        names_df = spark.range(start, end, numPartitions=1).select(
            F.col("id").cast("string").alias("source_file")
        )
        return names_df.crossJoin(
            F.broadcast(create_df(spark, table_name, [row]).drop("source_file"))
        )

    stored_df = create_range_df("case_rows", make_export_row(None), 299_000, 1_200_000)
    diff_df = cases.reparse_diff(
        stored_df, create_range_df("preview_rows", parsed(None), 0, 300_000)
    )
    exchanges = collect_exchanges(diff_df)
    assert (
        max(
            exchange.n_rows
            for exchange in exchanges
            if "source_file" not in exchange.columns
        )
        <= 1 << 17
    )
    # A few of the 900,000 unparsed files pass the filter as false positives; the join drops them.
    n_passed = min(
        exchange.n_rows for exchange in exchanges if "source_file" in exchange.columns
    )
    assert 0 < (n_passed - 1000) / 900_000 < 0.01
    assert {row.n_same for row in diff_df.collect()} == {1000}
