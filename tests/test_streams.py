"""A stream's final output is independent of micro-batch boundaries, arrival order, restarts and replays."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from docketry.queries import streams_sql
from docketry.schema import FIELDS
from docketry.sources.arrivals import read_table_stream
from docketry.sources.keyed_table import KeyedTable
from docketry.sources.tables import load
from docketry.streaming import case_table, collection, fetch_monitor
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    collect_scan_metrics,
    settings,
    write_rows,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Stream a table in random order as four micro-batches over two runs, failing the first run just after a write."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_second_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped before the progress was saved")

        return original_foreach_batch(writer, write_then_fail)

    def run_with_restart(table, start_stream):
        rows = read_rows(awkward_dir, table)
        random.Random(0).shuffle(rows)

        def ingest_batches(*batch_ids):
            for batch_id in batch_ids:
                write_rows(
                    tmp_path / "in", table, rows[batch_id::4], f"delivery{batch_id}"
                )
            return start_stream(
                read_table_stream(spark, f"{tmp_path}/in", table, files_per_batch=1),
                f"{tmp_path}/out",
            ).finish()

        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped before"
        ):
            patched.setattr(DataStreamWriter, "foreachBatch", fail_after_second_batch)
            ingest_batches(0, 1)
        return ingest_batches(2, 3)

    return run_with_restart


def test_list_deduplication(run_roughly, awkward_dir):
    deduplicated_df = run_roughly("listing_rows", collection.consolidate_lists).drop(
        "dedupe_key"
    )
    assert_same_rows(
        deduplicated_df, run_sql(streams_sql.STREAM_LIST_DEDUPE, awkward_dir)
    )


def test_fetch_queue(spark, run_roughly, awkward_dir):
    pages_df = load(spark, awkward_dir, "raw_pages")
    queue_df = run_roughly(
        "list_files",
        lambda lists_df, output: collection.queue_fetches(lists_df, pages_df, output),
    )
    entries = brute_force.build_worklist(
        read_rows(awkward_dir, "list_files"), read_rows(awkward_dir, "raw_pages")
    )
    assert_same_rows(queue_df, brute_force.build_fetch_queue(entries))


def test_page_extraction(run_roughly, awkward_dir):
    parsed_df = run_roughly("raw_pages", collection.extract_pages).select(
        "source_file", *FIELDS
    )
    expected = brute_force.preview(
        read_rows(awkward_dir, "raw_pages"), read_rows(awkward_dir, "provinces")
    )
    assert_same_rows(
        parsed_df, brute_force.select_columns(expected, " ".join(parsed_df.columns))
    )


def test_keyword_alerts(spark, run_roughly, awkward_dir):
    crawls_df = load(spark, awkward_dir, "crawl_runs")
    alerts_df = run_roughly(
        "decision_texts",
        lambda texts_df, output: collection.alert_on_keywords(
            texts_df, crawls_df, output
        ),
    )
    assert_same_rows(alerts_df, run_sql(streams_sql.STREAM_SEARCH_ALERTS, awkward_dir))


def test_upserts_cases_and_quarantines_parse_errors(
    spark, run_roughly, awkward_dir, tmp_path
):
    assert_same_rows(
        run_roughly("preview_rows", case_table.upsert_cases),
        run_sql(streams_sql.STREAM_CASE_UPSERT, awkward_dir),
    )
    failed_rows = run_sql(
        "SELECT DISTINCT * FROM preview_rows WHERE parse_error <> ''", awkward_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("batch"), failed_rows
    )


def test_win_rates(run_roughly, awkward_dir):
    assert_same_rows(
        run_roughly("case_rows", case_table.track_win_rates).drop("score_sum"),
        run_sql(streams_sql.STREAM_WIN_RATES, awkward_dir),
    )


def test_fetch_health(run_roughly, awkward_dir):
    hourly_health_df = run_roughly("fetch_responses", fetch_monitor.track_fetch_health)
    assert_same_rows(
        hourly_health_df, run_sql(streams_sql.STREAM_FETCH_HEALTH, awkward_dir)
    )


def test_failure_bursts(run_roughly, awkward_dir):
    bursts_df = run_roughly("fetch_responses", fetch_monitor.detect_failure_bursts)
    assert_same_rows(bursts_df, run_sql(streams_sql.STREAM_FAILURE_BURSTS, awkward_dir))


def test_late_failure_merges_two_bursts_or_completes_one(spark, tmp_path):
    base_time = datetime(2026, 7, 1, 12)

    def ingest_failures(*offset_seconds):
        rows = [
            {
                "response_id": n,
                "list_id": 1,
                "url": f"u{n % 7}",
                "tried_at": base_time + timedelta(seconds=n),
            }
            for n in offset_seconds
        ]
        write_rows(tmp_path / "in", "fetch_responses", rows, f"from{offset_seconds[0]}")
        responses_df = read_table_stream(spark, f"{tmp_path}/in", "fetch_responses")
        bursts = collect_rows(
            fetch_monitor.detect_failure_bursts(
                responses_df, f"{tmp_path}/out"
            ).finish()
        )
        return sorted(
            (
                (row["first_at"] - base_time).seconds,
                (row["last_at"] - base_time).seconds,
                row["n_failures"],
            )
            for row in bursts
        )

    assert ingest_failures(0, 60, 120, 180, 300, 310, 320, 1000, 1060) == [
        (0, 180, 4),
        (300, 320, 3),
    ]
    assert ingest_failures(1120) == [(0, 180, 4), (300, 320, 3), (1000, 1120, 3)]
    assert ingest_failures(240) == [(0, 320, 8), (1000, 1120, 3)]


def test_burst_detection_prunes_partitions_for_other_days(spark, tmp_path):
    def ingest_failures(day):
        attempts = [
            {
                "response_id": 10 * day + n,
                "list_id": 1,
                "url": "u",
                "tried_at": datetime(2026, 7, day, 12, 0, n),
            }
            for n in range(3)
        ]
        write_rows(tmp_path / "in", "fetch_responses", attempts, f"day{day}")
        responses_df = read_table_stream(spark, f"{tmp_path}/in", "fetch_responses")
        return (
            fetch_monitor.detect_failure_bursts(responses_df, f"{tmp_path}/out")
            .finish()
            .count()
        )

    assert ingest_failures(9) == 1
    for partition_file in (tmp_path / "out/failures/day=2026-07-09").iterdir():
        partition_file.write_text(
            "spoiled for this test, so that reading it would fail"
        )
    assert ingest_failures(5) == 2


def test_win_rates_retract_superseded_exports_and_ignore_stale_ones(spark, tmp_path):
    def ingest_export(hour, province):
        row = {
            "source_file": "a",
            "exported_at": datetime(2026, 7, 1, hour),
            "province": province,
            "outcome": "败诉",
        }
        write_rows(tmp_path / "in", "case_rows", [row], f"hour{hour}")
        stream = case_table.track_win_rates(
            read_table_stream(spark, f"{tmp_path}/in", "case_rows"), f"{tmp_path}/out"
        )
        return dict(stream.finish().select("province", "n_cases").collect())

    assert [ingest_export(2, "甲"), ingest_export(3, "乙"), ingest_export(1, "丙")] == [
        {"甲": 1},
        {"乙": 1},
        {"乙": 1},
    ]


def test_list_deduplication_is_stateless_prunes_by_crawl_and_handles_late_rows(
    spark, tmp_path, monkeypatch
):
    def make_row(crawl_id, pos, serial):
        metadata = {
            "crawl_id": crawl_id,
            "page_no": 1,
            "pos": pos,
            "scraped_at": datetime(2026, 7, 1 + crawl_id),
        }
        return metadata | {"cells": [f"（2025）测{serial}号"]}

    rows_read, original_find = [], KeyedTable.find

    def find_with_metrics(table, lookup_df):
        rows_read.append(
            collect_scan_metrics(
                matched_df := original_find(table, lookup_df), "/table/"
            ).n_rows
        )
        return matched_df

    def run_stream():
        listings_df = read_table_stream(
            spark, f"{tmp_path}/in", "listing_rows", files_per_batch=1
        )
        stream = collection.consolidate_lists(listings_df, f"{tmp_path}/out")
        deduplicated_df = stream.finish()
        assert not any(
            progress.stateOperators for progress in stream.query.recentProgress
        )
        return deduplicated_df

    monkeypatch.setattr(KeyedTable, "find", find_with_metrics)
    for crawl_id in range(5):
        crawl_rows = [make_row(crawl_id, n + 10, n) for n in range(50)]
        os.utime(
            write_rows(tmp_path / "in", "listing_rows", crawl_rows, f"crawl{crawl_id}"),
            (crawl_id + 1, crawl_id + 1),
        )
    assert run_stream().count() == 250
    write_rows(
        tmp_path / "in", "listing_rows", [make_row(0, 1, 7), make_row(0, 99, 8)], "late"
    )
    assert sorted(row.pos for row in run_stream().where("crawl_id = 0").collect()) == [
        1,
        *range(10, 17),
        *range(18, 60),
    ]
    assert rows_read[:4] == [0] * 4 and 0 < rows_read[4] <= 50


@pytest.mark.parametrize(
    "table, stream, last, sql",
    [
        (
            "preview_rows",
            case_table.upsert_cases,
            "/table",
            streams_sql.STREAM_CASE_UPSERT,
        ),
        (
            "case_rows",
            case_table.track_win_rates,
            "/files",
            streams_sql.STREAM_WIN_RATES,
        ),
        (
            "fetch_responses",
            fetch_monitor.detect_failure_bursts,
            "/table",
            streams_sql.STREAM_FAILURE_BURSTS,
        ),
    ],
    ids=["case upsert", "win rates", "failure bursts"],
)
def test_recovers_from_failure_between_sink_writes(
    spark, awkward_dir, tmp_path, monkeypatch, table, stream, last, sql
):
    rows = read_rows(awkward_dir, table)
    original_upsert = KeyedTable.upsert
    for batch_id in range(2):
        write_rows(tmp_path / "in", table, rows[batch_id::2], f"delivery{batch_id}")

    def run_stream():
        return stream(
            read_table_stream(spark, f"{tmp_path}/in", table, files_per_batch=1),
            f"{tmp_path}/out",
        ).finish()

    def fail_before_last_write(self, changes, version):
        if self.path.endswith(last) and version == 1:
            raise InterruptedError("stopped between two outputs")
        return original_upsert(self, changes, version)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped between"
    ):
        patched.setattr(KeyedTable, "upsert", fail_before_last_write)
        run_stream()
    assert_same_rows(run_stream().drop("score_sum"), run_sql(sql, awkward_dir))
