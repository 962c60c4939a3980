"""Test that approximate aggregates stay within their error bounds. Names generated here are synthetic."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime

from docketry.jobs.case_table import track_growth
from docketry.plans import estimates
from docketry.queries import cases_sql, common_sql, statistics
from tests.brute_force import group_rows
from tests.support import create_df, read_rows, collect_rows, run_sql, write_rows


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    by_cause = group_rows(
        run_sql(
            f"SELECT * FROM ({cases_sql.CASES_TYPED}) WHERE support_rate IS NOT NULL",
            data_dir,
        ),
        "cause",
    )
    result = collect_rows(statistics.approx_rate_quantiles(spark, data_dir))
    assert {row["cause"]: row["n_rates"] for row in result} == {
        cause: len(rows) for cause, rows in by_cause.items()
    }
    for row in result:
        rates = sorted(case["support_rate"] for case in by_cause[row["cause"]])
        tolerance = 0.01 * len(rates) + 1
        for column, quantile in estimates.RATE_QUANTILES.items():
            assert row[column] in rates
            min_rank = bisect_left(rates, row[column]) + 1
            max_rank = bisect_right(rates, row[column])
            assert min_rank - tolerance <= quantile * len(rates) <= max_rank + tolerance


def test_growth_estimates_are_within_five_percent(spark, data_dir):
    trimmed = common_sql.trim("case_no")
    case_no = f"if({trimmed} IN {common_sql.MISSING_MARKERS}, NULL, {common_sql.to_fullwidth_brackets(trimmed)})"
    by_day = group_rows(
        run_sql(
            f"SELECT exported_at::DATE AS day, {case_no} AS number FROM case_rows",
            data_dir,
        ),
        "day",
    )
    result = collect_rows(
        statistics.approx_collection_growth(spark, data_dir).orderBy("export_date")
    )
    assert [row["export_date"] for row in result] == sorted(by_day)
    seen = set()
    for row in result:
        daily_cases = {case["number"] for case in by_day[row["export_date"]]} - {None}
        seen |= daily_cases
        assert row["n_rows"] == len(by_day[row["export_date"]])
        assert abs(row["day_cases"] - len(daily_cases)) <= max(
            2, 0.05 * len(daily_cases)
        )
        assert abs(row["total_cases"] - len(seen)) <= max(2, 0.05 * len(seen))


def test_track_growth_is_incremental_and_idempotent(spark, tmp_path):
    def ingest_day(day, case_nos):
        rows = [
            {
                "case_no": case_no,
                "source_file": "a",
                "exported_at": datetime(2026, 7, day),
            }
            for case_no in case_nos
        ]
        result = track_growth(
            spark,
            write_rows(tmp_path, "case_rows", rows, f"day{day}"),
            f"{tmp_path}/out",
        )
        return [tuple(row)[1:] for row in result.rows.orderBy("export_date").collect()]

    assert ingest_day(1, [None, "N/A"]) == [(2, 0, 0)]
    ingest_day(2, ["(1)", "（1） ", "2"])
    assert (
        ingest_day(3, ["2", "3"])
        == ingest_day(3, ["2", "3"])
        == [(2, 0, 0), (3, 2, 2), (2, 2, 3)]
    )


def _frequent_companies(rows):
    names = (
        row["doc_title"].partition(";")[0].strip()
        for row in rows
        if ";" in (row["doc_title"] or "")
    )
    counts = Counter(name for name in names if "公司" in name)
    return {
        name: count for name, count in counts.items() if count * 200 >= counts.total()
    }


def test_repeat_plaintiffs_are_counted_exactly(spark, data_dir):
    plaintiff_counts = dict(
        statistics.approx_repeat_plaintiffs(spark, data_dir).collect()
    )
    assert plaintiff_counts == _frequent_companies(read_rows(data_dir, "case_rows"))


def test_repeat_plaintiffs_detects_heavy_hitter_at_threshold(spark):
    names = [
        "常" if n % 200 == 0 else "少" if n % 250 == 1 else str(n)
        for n in range(20_000)
    ]
    rows = [{"doc_title": f"{name}公司;某"} for name in names]
    plaintiffs_df = estimates.repeat_plaintiffs(
        create_df(spark, "case_rows", rows).repartition(7)
    )
    assert dict(plaintiffs_df.collect()) == {"常公司": 100}
