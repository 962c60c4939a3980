"""Check queries against hand-computed results on small synthetic inputs, covering ties, nulls and boundary values."""

import hashlib
import json
from datetime import date, datetime, timedelta

import pytest

from docketry.jobs import analysis, case_table, parse
from docketry.queries import catalog
from tests.support import write_rows

WON = "原告胜诉"
PARTLY = "部分胜诉"
LOST = "败诉"
OPEN = "无法判断"


def at(hour: int) -> datetime:
    return datetime(2026, 7, 1, hour)


def number(serial: int | str, year: int = 2025) -> str:
    return f"（{year}）测01民初{serial}号"


def make_scraped_row(crawl_id, pos, *cells, hour=0, page_no=1, href=None):
    metadata = {"crawl_id": crawl_id, "page_no": page_no, "pos": pos}
    return metadata | {"cells": list(cells), "href": href, "scraped_at": at(hour)}


def case(source_file, hour=0, **fields):
    return {"source_file": str(source_file), "exported_at": at(hour)} | fields


def make_reviews(*rows):
    columns = "doc_id", "reviewed_at", "outcome", "claim_amount"
    return [
        {"review_id": review_id} | dict(zip(columns, row))
        for review_id, row in enumerate(rows, start=1)
    ]


def texts(*bodies, **fields):
    return [
        {"doc_id": doc_id, "body": body} | fields
        for doc_id, body in enumerate(bodies, start=1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns a set of rows (all columns by default)."""

    def run_query(name, columns="*", **tables):
        for table, rows in tables.items():
            write_rows(tmp_path, table, rows)
        rows = catalog()[name](spark, str(tmp_path)).select(columns.split()).collect()
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query


SCRAPED_ROWS = [
    make_scraped_row(2, 1, number(1), "乙法院", hour=1),
    make_scraped_row(1, 2, number(1), "甲法院", hour=1),
    make_scraped_row(1, 2, number(1), "甲法院", hour=1),
    make_scraped_row(1, 3, number(1), hour=5),
    make_scraped_row(2, 2, href="http://a", hour=3),
    make_scraped_row(9, 1, href="http://a", hour=2),
    make_scraped_row(2, 3),
]


def test_merge_reviews_logs_changes_and_quarantines_invalid_reviews(spark, tmp_path):
    decisions = texts(
        "诉请100元。全部支持。判决如下：给付50元", "判决如下：给付50元", None
    )
    labels = make_reviews(
        (1, at(1), LOST, 100.0),
        (1, at(1), WON, float("nan")),
        (2, at(0), "胜", 400.0),
        (9, at(0), WON, 0.0),
    )
    input_paths = write_rows(tmp_path, "decision_texts", decisions), write_rows(
        tmp_path, "review_labels", labels
    )
    result = case_table.merge_reviews(spark, *input_paths, f"{tmp_path}/out")

    columns = "doc_id outcome claim_amount support_rate outcome_review_id claim_review_id disputed".split()
    assert sorted(result.rows.select(columns).collect()) == [
        (1, WON, 100.0, 0.5, 2, 1, True),
        (2, OPEN, 400.0, 0.12, None, 3, False),
        (3, OPEN, None, None, None, None, False),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/changes").collect() == [
        (2, "claim_amount", "", "400", 3)
    ]
    assert dict(
        spark.read.parquet(f"{tmp_path}/out/set_aside")
        .select("review_id", "reasons")
        .collect()
    ) == {
        2: "bad_claim_amount",
        3: "bad_outcome",
        4: "unknown_decision,bad_claim_amount",
    }


def test_release_generalizes_records_until_k_anonymous(spark, tmp_path):
    records = [
        "借,京,9999.99",
        "借,京,0",
        "借,沪,5",
        "借,津,5",
        "租,京,5",
        "买,京,5",
        "借,京,10000",
    ]
    lines = [
        "source_file,案由,所在省份,诉请标的额",
        *(f"{n},{record}" for n, record in enumerate(records)),
    ]
    (tmp_path / "cases.csv").write_text("\n".join([*lines, lines[-1]]), "utf-8")
    result = case_table.release_cases(
        spark, f"{tmp_path}/cases.csv", f"{tmp_path}/out", k=2
    )

    assert result.figures == {
        "n_level_0": 2,
        "n_level_1": 2,
        "n_level_2": 2,
        "n_withheld": 1,
    }
    output_lines = [
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text("utf-8").splitlines()[1:]
    ]
    assert sorted(output_lines) == sorted(
        2 * ["借,京,0–1万,(空),(空),0", "借,,0–1万,(空),(空),1", ",,0–1万,(空),(空),2"]
    )


def make_response(response_id, url, offset_seconds, list_id=1, html=None):
    tried_at = datetime(2026, 7, 1, 23, 59) + timedelta(seconds=offset_seconds)
    return {
        "response_id": response_id,
        "list_id": list_id,
        "url": url,
        "tried_at": tried_at,
        "html": html,
    }


def test_dispute_table_has_one_row_per_dispute_and_accounts_for_all_decisions(
    spark, tmp_path
):
    first_instance = f"{number(1)}诉请100元。全部支持"
    appeals = [
        f"{number(serial)}不服{number(appealed_serial)}。"
        for serial, appealed_serial in [(2, 1), (3, 1), (8, 9), (9, 8)]
    ]
    decisions = texts(
        first_instance,
        first_instance,
        appeals[0] + "部分支持，给付40元",
        *appeals[1:],
        " \N{IDEOGRAPHIC SPACE}",
        "撤诉",
    )
    for index, day in {0: 1, 1: 2, 2: 31}.items():
        decisions[index] |= {
            "judge_date": date(2025, 1, day),
            "cause": f" 案由{index}",
            "court": "北京法院",
        }
    result = parse.build_dispute_table(
        spark, write_rows(tmp_path, "decision_texts", decisions), f"{tmp_path}/out"
    )

    assert sorted(result.rows.collect()) == [
        (1, 3, 3, 1, "案由0", "北京", 100.0, 40.0, WON, PARTLY, True, 30),
        (8, 8, 1, 0, "", "", None, None, OPEN, OPEN, None, None),
    ]
    members_df = spark.read.parquet(f"{tmp_path}/out/members").orderBy("doc_id")
    assert [row.root_id or row.reason for row in members_df.collect()] == [
        1,
        1,
        1,
        1,
        "circle",
        "circle",
        "no_text",
        8,
    ]


def test_backfill_fills_missing_values_by_source_priority_and_logs_changes(
    spark, tmp_path
):
    exports = [
        case(
            "a",
            2,
            case_no=number(1),
            cause="NaT",
            court=" 乙县法院 ",
            doc_title="租赁纠纷",
        ),
        case("b", 1, case_no=number(1), cause="房屋租赁纠纷", court="丙法院"),
        case(
            "c",
            case_no=number(2),
            cause="展开查看详情",
            province="N/A",
            doc_title="甲;乙房屋租赁纠纷一审",
        ),
        case("d", cause="租赁纠纷"),
    ]
    courts = [
        "海南乙县法院",
        "丁法院",
        "海南乙县法院",
        "法院执行局",
        "法院执行局",
        "法院执行局",
    ]
    listing_rows = [
        make_scraped_row(1, pos, number(2).replace("（", "("), court)
        for pos, court in enumerate(courts)
    ]
    input_paths = write_rows(tmp_path, "case_rows", exports), write_rows(
        tmp_path, "listing_rows", listing_rows + [listing_rows[1]] * 3
    )
    place_names_path = write_rows(
        tmp_path, "place_names", [{"priority": -5, "place": "乙县", "province": "青海"}]
    )
    result = case_table.backfill_cases(
        spark, *input_paths, f"{tmp_path}/out", place_names=place_names_path
    )

    assert set(spark.read.parquet(f"{tmp_path}/out/filled").collect()) == {
        (number(1), "cause", "NaT", "房屋租赁纠纷", "export"),
        (number(1), "province", None, "青海", "court"),
        (number(2), "cause", "展开查看详情", "房屋租赁纠纷", "title"),
        (number(2), "court", None, "海南乙县法院", "list"),
        (number(2), "province", "N/A", "海南", "court"),
    }
    assert list(result.figures.values()) == [2, 1, 2, 0, 1, 1]
    reports_df = analysis.analyze_cases(
        spark, f"{tmp_path}/out/cases", f"{tmp_path}/reports"
    ).rows
    assert {
        row.label for row in reports_df.where("report = 'province_counts'").collect()
    } == {"青海", "海南", "(空)"}
    with pytest.raises(FileExistsError, match="is an input"):
        case_table.backfill_cases(
            spark, f"{tmp_path}/out/cases", input_paths[1], f"{tmp_path}/out"
        )


JUDGED_CASES = [
    case(1, cause="借", province="京", outcome=WON, public_notice="是"),
    case(2, cause="借", province="N/A", outcome=f" {PARTLY}", public_notice=" 是"),
    case(3, cause="租", province="京", outcome=LOST),
    case(4, cause="借", province="京", outcome=OPEN),
]
