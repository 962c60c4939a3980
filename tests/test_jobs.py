"""End-to-end job tests covering raw file inputs, restarts after interruption and missing inputs. All cases are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest

from docketry.errors import MissingInputError
from docketry.jobs import analysis, case_table, export, fetch, lists, parse, workflow
from docketry.plans.listing import consolidate_listing
from docketry.plans.reports import REPORTS
from docketry.plans.worklist import parse_list_entries, entries_within_limit
from docketry.schema import FIELDS, LIST_JSON_KEYS, PREVIEW_COLUMNS, headers
from docketry.sources.files import write_list_files, write_packed_lists
from docketry.sources.inputs import read_lists
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    read_rows,
    collect_rows,
    write_rows,
)

NOON = datetime(2026, 7, 1, 12)

PAGE = (
    '<h4 class="clearfix"><span>审理法院：</span><a>青海省海南州法院</a></h4><div id="aydiv">借款纠纷</div>'
    '<div class="PDF_box"><p>（2025）测01民初7号</p><p>诉讼请求：归还1,000元。</p>'
    "<p>甲签合同有效，本院部分支持。</p><p>判决如下：给付250元。</p></div>"
).ljust(600)


def list_part_files(folder) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_csv_rows(folder, **reader_options) -> list[dict]:
    rows = []
    for part in list_part_files(folder):
        with part.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file, **reader_options)
    return rows


def make_scraped_row(crawl_id, page_no, pos, serial):
    cells = [f"（2025）测{serial}号", "某法院"]
    return {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "pos": pos,
        "cells": cells,
        "href": f"/{serial}",
        "scraped_at": NOON,
    }


def stop(*args, **kwargs):
    raise InterruptedError("the run was stopped")


@pytest.mark.parametrize("folder_per_crawl", [False, True])
def test_consolidated_json_lists_are_readable_by_plan_fetch(
    spark, tmp_path, folder_per_crawl
):
    listing_path = write_rows(
        tmp_path,
        "listing_rows",
        [
            make_scraped_row(1, 2, 1, 3),
            make_scraped_row(1, 1, 2, 1),
            make_scraped_row(1, 1, 1, 2),
            make_scraped_row(1, 2, 2, 2),
        ],
    )
    result = lists.consolidate_lists(
        spark, listing_path, f"{tmp_path}/out", folder_per_crawl=folder_per_crawl
    )

    assert result.figures == {"n_kept": 3}
    (part_file,) = (tmp_path / "out/lists").rglob("part-*")
    assert "某法院" in part_file.read_text("utf-8")
    content = json.loads(part_file.read_bytes())
    entries = content if folder_per_crawl else content["entries"]
    assert [entry["案号"] for entry in entries] == [
        "（2025）测2号",
        "（2025）测1号",
        "（2025）测3号",
    ]
    assert list(entries[0]) == list(LIST_JSON_KEYS.values())

    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/（2025）测1号.html").write_bytes(b"x" * 501)
    (tmp_path / "raw/（2025）测2号.html").write_bytes(b"x" * 500)
    paths = f"{tmp_path}/out/lists", f"{tmp_path}/raw", f"{tmp_path}/plan"
    assert fetch.plan_fetch(spark, *paths).figures == {
        "n_pending": 2,
        "n_skipped": 1,
        "n_no_link": 0,
        "n_unusable_lists": 0,
    }
    pending = {
        row.list_index: row.url
        for row in spark.read.parquet(f"{tmp_path}/plan/worklist").collect()
    }
    assert pending == {
        1: "https://decisions.example/2",
        3: "https://decisions.example/3",
    }
    assert (
        fetch.plan_fetch(spark, *paths, max_items=2, skip_existing=False).figures[
            "n_skipped"
        ]
        == 0
    )
    assert {
        row.list_index
        for row in spark.read.parquet(f"{tmp_path}/plan/worklist").collect()
    } == {1, 2}


def test_rerun_overwrites_lists(spark, tmp_path):
    listing_path = write_rows(
        tmp_path,
        "listing_rows",
        [make_scraped_row(1, 1, 1, 1), make_scraped_row(2, 2, 1, 2)],
    )
    lists.consolidate_lists(
        spark, listing_path, f"{tmp_path}/out", folder_per_crawl=True
    )
    assert lists.consolidate_lists(
        spark, listing_path, f"{tmp_path}/out", max_pages=0
    ).figures == {"n_kept": 1}
    assert [
        json.loads(part.read_bytes())["crawl_id"]
        for part in (tmp_path / "out/lists").rglob("part-*")
    ] == [1]


def test_long_list_is_split_into_multiple_arrays(spark, tmp_path, as_if_large):
    entries_df = consolidate_listing(
        create_df(
            spark,
            "listing_rows",
            [make_scraped_row(7, n // 5, n % 5, n) for n in range(50)],
        )
    )
    write_list_files(entries_df, str(tmp_path / "lists"), entries_per_file=4)
    partition_dirs = [
        tmp_path / f"lists/crawl_id=7/first_index={index}" for index in range(1, 51, 4)
    ]
    arrays = [
        json.loads(part.read_bytes())
        for folder in partition_dirs
        for part in list_part_files(folder)
    ]
    assert [len(array) for array in arrays] == [4] * 12 + [2]
    assert [entry["案号"] for array in arrays for entry in array] == [
        f"（2025）测{n}号" for n in range(50)
    ]

    write_packed_lists(entries_df, str(tmp_path / "packed"), entries_per_array=4)
    worklists = []
    for layout in ("lists", "packed"):
        files_df = read_lists(spark, str(tmp_path / layout))
        parsed_df = parse_list_entries(files_df).select("list_index", *LIST_JSON_KEYS)
        assert_same_rows(parsed_df, collect_rows(entries_df.select(parsed_df.columns)))
        limited_df = entries_within_limit(files_df, max_items=6)
        worklists.append(
            sorted(limited_df.select("list_id", "list_index", "source_file").collect())
        )
    assert (
        worklists[0]
        == worklists[1]
        == [(7, n + 1, f"（2025）测{n}号.html") for n in range(6)]
    )
    validation_df = lists.check_lists(
        spark, f"{tmp_path}/lists", f"{tmp_path}/check"
    ).rows
    assert validation_df.collect() == [(7, "ok", 50, 50, 0)]


def test_invalid_list_files_are_quarantined_and_valid_ones_planned(
    spark, tmp_path, caplog
):
    folder = tmp_path / "lists"
    folder.mkdir()
    for name, text in {
        "a.json": '[{"链接": "x"}, 3, {}]',
        "b.json": "",
        "c 100%.json": "{}",
    }.items():
        (folder / name).write_text(text, "utf-8")

    assert lists.check_lists(spark, str(folder), f"{tmp_path}/check").figures == {
        "n_files": 3,
        "n_unusable": 2,
    }
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/check/set_aside")
        .select("list_id", "verdict", "content")
        .collect()
    )
    assert sorted(map(tuple, quarantined_rows)) == [
        (2, "malformed", ""),
        (3, "not_array", "{}"),
    ]

    plan = fetch.plan_fetch(
        spark,
        str(folder),
        f"{tmp_path}/no pages yet",
        f"{tmp_path}/plan",
        base_url="http://h.example/d/i",
    )
    assert {(row.url, row.status) for row in plan.rows.collect()} == {
        ("http://h.example/d/x", "pending"),
        (None, "no_link"),
    }
    assert "2 list files are not JSON arrays" in caplog.text


def test_land_pages_logs_failures_and_recovers_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    outcomes, expected_store = brute_force.simulate_landing(
        *(
            read_rows(awkward_dir, name)
            for name in ("list_files", "raw_pages", "fetch_responses")
        )
    )
    by_status = brute_force.group_rows(outcomes, "status")

    def run_landing():
        inputs = (
            f"{awkward_dir}/list_files.parquet",
            f"{awkward_dir}/fetch_responses.parquet",
        )
        return fetch.land_pages(
            spark, *inputs, str(tmp_path), pages=f"{awkward_dir}/raw_pages.parquet"
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(fetch, "write_tab_separated", stop)
        run_landing()
    result = run_landing()

    assert {
        row.source_file: row.content
        for row in fetch.get_page_store(spark, str(tmp_path)).read().collect()
    } == expected_store
    assert all(
        len(expected_store[row.source_file]) == 500
        for row in result.rows.where("status = 'fetched'").collect()
    )
    assert result.failed and result.figures["n_ok"] + result.figures["n_bad"] == len(
        outcomes
    )
    still_failing = [
        entry
        for entry in by_status["failed"]
        if len(expected_store.get(entry["source_file"]) or b"") <= 500
    ]
    logged_failures = read_csv_rows(
        tmp_path / "failure_log", delimiter="\t", fieldnames=["url", "list_title"]
    )
    assert_same_rows(
        logged_failures, brute_force.select_columns(still_failing, "url list_title")
    )


def test_land_pages_respects_attempt_limit_and_skips_manually_saved_pages(
    spark, tmp_path
):
    content = json.dumps(
        [
            {"案号": "a", "链接": "http://h.example/a"},
            {"案号": "b", "链接": "http://h.example/b"},
        ]
    )
    lists_path = write_rows(
        tmp_path, "list_files", [{"list_id": 1, "written_at": NOON, "content": content}]
    )
    responses = [
        {
            "response_id": n,
            "list_id": 1,
            "url": "http://h.example/a",
            "tried_at": NOON,
            "html": html,
        }
        for n, html in enumerate([None, "", "", PAGE])
    ]
    paths = (
        lists_path,
        write_rows(tmp_path, "fetch_responses", responses),
        f"{tmp_path}/out",
    )

    def collect_statuses(result):
        return [
            (row.status, row.tries)
            for row in result.rows.orderBy("list_index").collect()
        ]

    assert collect_statuses(fetch.land_pages(spark, *paths, tries=0)) == [
        ("failed", 1),
        ("failed", 0),
    ]
    manual_pages_path = write_rows(
        tmp_path,
        "raw_pages",
        [{"source_file": "b.html", "content": PAGE.encode(), "landed_at": NOON}],
    )
    result = fetch.land_pages(spark, *paths, tries=4, pages=manual_pages_path)
    assert collect_statuses(result) == [("fetched", 4), ("skipped", 0)]
    assert not result.failed
    assert (
        len(
            read_csv_rows(
                tmp_path / "out/failure_log",
                delimiter="\t",
                fieldnames=["url", "title"],
            )
        )
        == 2
    )


def test_parse_pages_converts_html_folder_to_csv_and_json(spark, tmp_path):
    folder = tmp_path / "raw pages"
    (folder / "old").mkdir(parents=True)
    for name in (
        "另存 (1) #2 100%+[x].html",
        "b.html",
        "_hidden.html",
        "c.HTML",
        "old/d.html",
    ):
        (folder / name).write_text(PAGE, "utf-8")
    (folder / "empty.html").touch()
    (folder / "hostile.html").write_text("&#" + "9" * 5000 + ";")

    for _ in range(2):
        result = parse.parse_pages(
            spark, str(folder), f"{tmp_path}/csv", f"{tmp_path}/json", term="甲签"
        )

    assert result.figures == {"n_pages": 5, "n_errors": 0}
    assert all(
        part.read_bytes().startswith(b"\xef\xbb\xbf")
        for part in list_part_files(tmp_path / "csv")
    )
    hidden_row, *rows = read_csv_rows(tmp_path / "csv")
    assert hidden_row == rows[0] | {"source_file": "_hidden.html"}
    assert list(rows[0]) == list(headers(PREVIEW_COLUMNS, "甲签").values())
    assert [row["source_file"] for row in rows] == [
        "b.html",
        "empty.html",
        "hostile.html",
        "另存 (1) #2 100%+[x].html",
    ]
    expected = "（2025）测01民初7号,借款纠纷,1000,250,0.25,部分胜诉,青海省海南州法院,海南,,无法判断,是,无法判断,否"
    assert ",".join(list(rows[0].values())[:13]) == expected
    assert (rows[1]["是否胜诉"], rows[1]["parse_error"]) == ("无法判断", "")
    assert (rows[2]["是否胜诉"], rows[2]["parse_error"]) == ("无法判断", "")
    lines = [
        line
        for part in list_part_files(tmp_path / "json")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert "案号" in lines[0]
    assert_same_rows([json.loads(line) for line in lines], [hidden_row, *rows])


def test_parse_pages_reports_unreadable_page_and_applies_pattern_and_containers(
    spark, tmp_path
):
    contents = {
        "a.htm": None,
        "sub/b.htm": "诉请1元<main>诉请2元</main>".encode(),
        "c.html": b"",
    }
    files = [{"source_file": name, "content": data} for name, data in contents.items()]
    pages_path = write_rows(tmp_path, "raw_pages", files)
    outputs = (f"{tmp_path}/csv", f"{tmp_path}/json")
    result = parse.parse_pages(
        spark, pages_path, *outputs, pattern="**/*.htm", containers=["main"]
    )
    assert result.figures == {"n_pages": 2, "n_errors": 1}
    rows = [
        (row["诉请标的额"], row["是否胜诉"], bool(row["parse_error"]))
        for row in read_csv_rows(tmp_path / "csv")
    ]
    assert rows == [("", "", True), ("2", "无法判断", False)]


def test_collect_decisions_matches_for_folder_and_table_inputs(spark, tmp_path):
    longer_page = PAGE.replace("（2025）", "(2025)").replace(
        "</p></div>", "裁判日期：2025-03-04</p></div>"
    )
    contents = {
        "a.html": PAGE,
        "old/_b.HTM": longer_page,
        "empty.html": "",
        "c.txt": PAGE,
    }
    (tmp_path / "saved/old").mkdir(parents=True)
    for name, text in contents.items():
        (tmp_path / "saved" / name).write_text(text, "utf-8")
    rows = [
        {"source_file": name, "content": text.encode(), "landed_at": NOON}
        for name, text in contents.items()
    ]
    table_path = write_rows(
        tmp_path, "raw_pages", [*rows, {"source_file": "lost.html"}]
    )

    for pages_path, unreadable in (
        (f"{tmp_path}/saved", {}),
        (table_path, {"lost.html": "unreadable"}),
    ):
        (case,) = parse.collect_decisions(
            spark, pages_path, f"{tmp_path}/out"
        ).rows.collect()
        assert (case.case_no, case.source_file, case.n_files) == (
            "（2025）测01民初7号",
            "old/_b.HTM",
            2,
        )
        assert str(case.judge_date) == "2025-03-04"
        excluded_df = spark.read.parquet(f"{tmp_path}/out/left_out").select(
            "source_file", "reason"
        )
        assert (
            dict(excluded_df.collect())
            == {"a.html": "further_copy", "empty.html": "no_case_number"} | unreadable
        )


def test_appended_runs_feed_case_history_and_upsert_jobs(spark, tmp_path):
    previews_path = f"{tmp_path}/preview_rows.parquet"
    exports_path = f"{tmp_path}/case_rows.parquet"
    for hour, page in enumerate([PAGE, PAGE.replace("250元", "500元")]):
        pages_path = write_rows(
            tmp_path,
            "raw_pages",
            [{"source_file": "a.html", "content": page.encode()}],
            f"pages{hour}",
        )
        parse.parse_pages(
            spark,
            pages_path,
            f"{tmp_path}/csv",
            f"{tmp_path}/json",
            append_to=previews_path,
        )
        export.export_cases(
            spark,
            f"{tmp_path}/csv",
            f"{tmp_path}/cases",
            run_time=NOON.replace(hour=hour),
            append_to=exports_path,
        )

    versions = (
        case_table.write_case_history(spark, exports_path, f"{tmp_path}/history")
        .rows.orderBy("version_no")
        .collect()
    )
    assert [(row.valid_from.hour, row.support_rate) for row in versions] == [
        (0, "0.25"),
        (1, "0.50"),
    ]
    (merged,) = case_table.upsert_cases(
        spark, previews_path, f"{tmp_path}/merged"
    ).rows.collect()
    assert (merged.support_rate, merged.merge_action) == ("0.50", "inserted")
    reports_df = analysis.analyze_cases(
        spark, f"{tmp_path}/merged/cases", f"{tmp_path}/reports"
    ).rows
    assert reports_df.where("label = '中位数'").first().figure == 0.5


def test_parsing_folder_without_html_fails_and_writes_nothing(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    with pytest.raises(MissingInputError, match="no HTML file"):
        parse.parse_pages(
            spark, f"{tmp_path}/raw", f"{tmp_path}/csv", f"{tmp_path}/json"
        )
    assert not (tmp_path / "csv").exists()


def test_exports_csv_files_with_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_bytes(
        '案由,案号,raw_标的片段\r\n" 甲\r\n乙 ",nan,证据\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "in/b.csv").write_bytes("案号,备注,source_file\n None,x,z\n\n".encode())

    export.export_cases(spark, f"{tmp_path}/in", f"{tmp_path}/out", keep_snippet=True)
    assert {row["raw_标的片段"] for row in read_csv_rows(tmp_path / "out")} == {
        "证据",
        "",
    }
    result = export.export_cases(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", run_time=NOON, sort_by_file=True
    )
    assert result.figures == {"n_cases": 2}

    rows = read_csv_rows(tmp_path / "out")
    assert list(rows[0]) == [
        *headers(FIELDS).values(),
        "source_file",
        "文书标题",
        "导出时间",
    ]
    assert [(row["案号"], row["案由"]) for row in rows] == [
        ("", "甲\r\n乙"),
        ("None", ""),
    ]
    assert {row["导出时间"] for row in rows} == {"2026-07-01 12:00:00"}


def test_reports_are_sorted_and_empty_reports_have_headers(
    spark, tmp_path, as_if_large
):
    (tmp_path / "cases.csv").write_text(
        "所在省份,是否胜诉\n乙,x\n甲,y\n甲,y\nN/A,y\n丙,x\n", "utf-8"
    )
    for _ in range(2):
        analysis.analyze_cases(spark, f"{tmp_path}/cases.csv", f"{tmp_path}/out")

    report_rows = {
        name: [tuple(row.values()) for row in read_csv_rows(tmp_path / "out" / name)]
        for name in REPORTS
    }
    assert report_rows["province_counts"] == [
        ("甲", "2", "1"),
        ("(空)", "1", "2"),
        ("丙", "1", "3"),
        ("乙", "1", "4"),
    ]
    assert report_rows["outcome_share"] == [("y", "3", "60.0"), ("x", "2", "40.0")]
    assert report_rows["cause_top10"] == [("(空)", "5", "1")]
    assert [row[::2] for row in report_rows["claim_segments"]] == [
        (str(n), "0") for n in range(1, 6)
    ]
    assert report_rows["support_rate_summary"] == [
        ("有效条数", "0.0"),
        ("均值", ""),
        ("中位数", ""),
        ("最小", ""),
        ("最大", ""),
    ]
    for name in ("win_rate_by_cause", "support_rate_histogram"):
        assert report_rows[name] == []
        assert len(list_part_files(tmp_path / "out" / name)) == 1
    header_lines = {
        name: list_part_files(tmp_path / "out" / name)[0]
        .read_text("utf-8-sig")
        .splitlines()[0]
        for name in REPORTS
    }
    assert (
        header_lines["cause_top10"] == "案由,件数,rank_no"
        and header_lines["win_rate_by_cause"] == "案由,条数,胜诉率均值"
    )
    assert header_lines["support_rate_summary"] == "指标,值" and header_lines[
        "support_rate_histogram"
    ].endswith("件数")

    overview_df = analysis.analyze_cases(
        spark, f"{tmp_path}/cases.csv", f"{tmp_path}/out", number_bars=True
    ).rows
    bars_df = overview_df.where("report = 'province_counts'").orderBy("bar_no")
    assert [row.label for row in bars_df.collect()] == ["(空)", "丙", "乙", "甲"]


@pytest.mark.parametrize(
    "job",
    [
        export.export_cases,
        analysis.analyze_cases,
        lists.check_lists,
        lists.consolidate_lists,
    ],
)
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


def test_uncommitted_preview_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "preview/_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="run the parse job first"):
        export.export_cases(spark, f"{tmp_path}/preview", f"{tmp_path}/out")


@pytest.mark.parametrize(
    "job",
    [export.export_cases, case_table.write_current_cases, lists.build_master_list],
)
def test_output_does_not_overwrite_unrelated_files(spark, tmp_path, job):
    source_path = write_rows(tmp_path, "case_rows", [])
    unrelated_path = write_rows(tmp_path / "out", "provinces", [])
    with pytest.raises(FileExistsError, match="holds provinces.parquet"):
        job(spark, source_path, f"{tmp_path}/out")
    with pytest.raises(FileExistsError, match="is an input"):
        job(spark, source_path, str(tmp_path))
    assert Path(source_path).exists() and Path(unrelated_path).exists()


def test_output_does_not_overwrite_input(spark, tmp_path):
    write_rows(
        tmp_path / "案 件",
        "case_rows",
        [{"source_file": "a", "exported_at": NOON}],
        "part-0",
    )
    with pytest.raises(FileExistsError, match="is an input"):
        case_table.write_current_cases(spark, f"{tmp_path}/案 件", f"{tmp_path}/案 件/")
    assert len(list_part_files(tmp_path / "案 件")) == 1


def test_workflow_resumes_from_interrupted_stage(
    spark, tiny_dir, tmp_path, monkeypatch
):
    tables = {
        "lists": "list_files",
        "responses": "fetch_responses",
        "pages": "raw_pages",
    }
    inputs = {
        parameter: f"{tiny_dir}/{name}.parquet" for parameter, name in tables.items()
    }

    def run_workflow(workspace, **options):
        stage_results = workflow.run_stages(
            spark, f"{tmp_path}/{workspace}", **inputs, **options
        ).figures
        return [stage for stage, result in stage_results.items() if result != "reused"]

    assert run_workflow("straight", stop="export") == ["fetch", "parse", "export"]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(fetch, "write_tab_separated", stop)
        run_workflow("stopped")
    assert run_workflow("stopped", stop="fetch") == ["fetch"]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(parse, "write_json", stop)
        run_workflow("stopped")
    assert run_workflow("stopped") == ["parse", "export", "analysis"]
    assert run_workflow("stopped") == []
    assert run_workflow("stopped", start="parse", stop="parse") == ["parse"]
    assert run_workflow("stopped", stop="export") == ["export"]
    assert run_workflow("stopped", stop="export", run_time=NOON) == ["export"]

    uninterrupted_df, resumed_df = (
        workflow.Workspace(spark, f"{tmp_path}/{name}").cases_with_origin()
        for name in ("straight", "stopped")
    )
    assert uninterrupted_df.where("fetched").count() > 0
    assert_same_rows(resumed_df, collect_rows(uninterrupted_df))


def test_stage_reruns_when_option_is_removed_or_input_changes(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/b.html").write_text(PAGE, "utf-8")
    provinces_path = write_rows(
        tmp_path, "provinces", [{"priority": 1, "province": "青海"}]
    )

    def run_workflow(**options):
        result = workflow.run_stages(
            spark,
            f"{tmp_path}/work",
            pages=f"{tmp_path}/saved",
            stop="parse",
            **options,
        )
        return result.figures["parse"] != "reused", sorted(
            result.rows.select("province", "claim_amount").collect()
        )

    assert run_workflow(provinces=provinces_path) == (True, [("青海", "1000")])
    assert run_workflow(provinces=provinces_path) == (False, [("青海", "1000")])
    assert run_workflow() == (True, [("海南", "1000")])
    (tmp_path / "saved/b.html").write_text(PAGE.replace("1,000", "2,000"), "utf-8")
    assert run_workflow() == (True, [("海南", "2000")])
    (tmp_path / "saved/_a.html").touch()
    assert run_workflow() == (True, [("", ""), ("海南", "2000")])


def test_workflow_passes_item_limit_and_flags_to_stages(spark, tmp_path):
    rows = [
        make_scraped_row(crawl_id, 1, pos, serial)
        for crawl_id in (10, 9)
        for pos, serial in enumerate((2, 1, 3))
    ]
    responses = [
        {
            "response_id": n,
            "list_id": 0,
            "url": f"https://decisions.example/{n}",
            "tried_at": NOON,
            "html": PAGE,
        }
        for n in (1, 2, 3)
    ]
    stale_pages = [
        {"source_file": "（2025）测1号.html", "content": b"x" * 600, "landed_at": NOON}
    ]
    inputs = {
        "listing_rows": write_rows(tmp_path, "listing_rows", rows),
        "responses": write_rows(tmp_path, "fetch_responses", responses),
        "pages": write_rows(tmp_path, "raw_pages", stale_pages),
    }
    options = {"per_crawl": True, "keep_snippet": True, "stop": "export"}
    workflow.run_stages(
        spark, f"{tmp_path}/work", max_items=2, skip_existing=False, **inputs, **options
    )

    cases = read_csv_rows(tmp_path / "work/cases")
    assert [(row["crawl_id"], row["source_file"]) for row in cases] == [
        (crawl_id, f"（2025）测{serial}号.html")
        for crawl_id in ("9", "10")
        for serial in (1, 2)
    ]
    assert all(row["raw_标的片段"].startswith("诉讼请求") for row in cases)
    assert set(
        workflow.run_stages(spark, f"{tmp_path}/work", **options).figures.values()
    ) == {"reused"}


@pytest.mark.parametrize(
    "start, needed", [("parse", "fetch"), ("export", "parse"), ("analysis", "export")]
)
def test_missing_stage_input_error_names_upstream_stage(spark, tmp_path, start, needed):
    with pytest.raises(MissingInputError, match=f"run the {needed} stage first"):
        workflow.run_stages(spark, str(tmp_path), start=start)


def test_upsert_cases_is_idempotent(spark, awkward_dir, tmp_path):
    def run_upsert():
        case_rows_path = f"{awkward_dir}/case_rows.parquet"
        return collect_rows(
            case_table.upsert_cases(
                spark,
                f"{awkward_dir}/preview_rows.parquet",
                str(tmp_path),
                case_rows=case_rows_path,
            ).rows
        )

    first_run_rows = run_upsert()
    assert {row["merge_action"] for row in first_run_rows} == {
        "inserted",
        "updated",
        "kept",
    }
    assert_same_rows(
        run_upsert(), [row | {"merge_action": "kept"} for row in first_run_rows]
    )
    failed_rows = {
        tuple(row.items())
        for row in read_rows(awkward_dir, "preview_rows")
        if row["parse_error"]
    }
    assert_same_rows(
        case_table.get_quarantine_table(spark, str(tmp_path)).read(),
        [dict(row) for row in failed_rows],
    )


def test_each_distinct_row_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    result = case_table.validate_cases(
        spark,
        f"{awkward_dir}/case_rows.parquet",
        f"{awkward_dir}/provinces.parquet",
        str(tmp_path),
    )
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("clean", "quarantine")
    )
    distinct_rows = {tuple(row.items()) for row in read_rows(awkward_dir, "case_rows")}
    assert_same_rows(
        clean_df.unionByName(quarantined_df.drop("failing_fields")),
        [dict(row) for row in distinct_rows],
    )
    assert (
        sum(len(row.failing_fields) for row in quarantined_df.collect())
        == result.rows.count()
    )


def test_review_queue_and_retry_backlog_files_match_returned_rows(
    spark, awkward_dir, tmp_path
):
    queue = case_table.write_review_queue(
        spark, f"{awkward_dir}/preview_rows.parquet", f"{tmp_path}/queue"
    )
    assert_same_rows(queue.rows.fillna(""), read_csv_rows(tmp_path / "queue"))
    backlog = fetch.write_retry_backlog(
        spark, f"{awkward_dir}/fetch_responses.parquet", f"{tmp_path}/backlog"
    )
    written_rows = read_csv_rows(tmp_path / "backlog", delimiter="\t")
    assert_same_rows(
        backlog.rows.select("url", "last_problem"),
        brute_force.select_columns(written_rows, "url last_problem"),
    )
