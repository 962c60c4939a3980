"""Tests for KeyedTable: upsert and delete semantics, recovery from interrupted writes, and shuffle and scan limits."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from docketry.errors import MissingInputError
from docketry.sources.keyed_table import REMOVED, KeyedTable
from tests.support import collect_exchanges, collect_scan_metrics, settings


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    table, rng, expected = (
        KeyedTable(spark, f"{tmp_path}/案 件", ["key"], max_changes=2),
        random.Random(1),
        {},
    )
    with pytest.raises(MissingInputError):
        table.read()
    for version in range(6):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(10), 5)
        ]
        assert (
            table.upsert(
                spark.createDataFrame(changes, f"key int, value int, {REMOVED} boolean")
            )
            == version
        )
        merged = expected | {
            key: None if removed else value for key, value, removed in changes
        }
        expected = {key: value for key, value in merged.items() if value is not None}
        assert dict(table.read().collect()) == expected
        lookup_df = table.find(spark.range(3, 3 + version).toDF("key"))
        assert dict(lookup_df.collect()) == {
            key: expected[key] for key in expected if 3 <= key < 3 + version
        }

    assert len(list(tmp_path.glob("*/*-full-*"))) == 3
    table.upsert(spark.createDataFrame([(99, 0)], "key int, value int"), version=5)
    assert dict(table.read().collect()) == expected and not spark.catalog.listTables()


def test_small_updates_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=2)
    table.upsert(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    for key in range(5):
        table.upsert(
            spark.range(key, key + 1).withColumns(
                {"value": F.col("id"), REMOVED: F.lit(key == 0)}
            )
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    assert (
        dict(table.read().where("id < 5").collect()) == {1: 1, 2: 2, 3: 3, 4: 4}
        and table.read().count() == 19_999
    )


def test_read_does_not_shuffle_snapshot_and_lookup_prunes_files(
    spark, tmp_path, as_if_large
):
    def make_pages(*range_args):
        return spark.range(*range_args).select(
            F.concat(F.lit("page "), "id").alias("name"), F.uuid().alias("content")
        )

    table = KeyedTable(spark, str(tmp_path), ["name"])
    with settings(spark, {"spark.docketry.bucketBytes": "20000"}):
        table.upsert(make_pages(3))
        table.upsert(make_pages(20_000))
        table.upsert(make_pages(10, 20))
        table.upsert(make_pages(15, 30))

    assert (
        table.read().count() == 20_000
        and max(exchange.n_rows for exchange in collect_exchanges(table.read())) <= 25
    )
    assert collect_scan_metrics(table.read(), "-full-").n_files > 30
    small_lookup_df = table.find(
        make_pages(16, 40_000, 15_000).union(make_pages(16, 17))
    )
    assert sorted(row.name for row in small_lookup_df.collect()) == [
        "page 15016",
        "page 16",
    ]
    assert collect_scan_metrics(small_lookup_df, "-full-").n_files <= 3
    large_lookup_df = table.find(make_pages(0, 20_000, 4))
    assert large_lookup_df.count() == 5000 and all(
        exchange.n_rows <= 25
        for exchange in collect_exchanges(large_lookup_df)
        if "content" in exchange.columns
    )


def test_initial_snapshot_is_rebucketed_when_buckets_are_too_large(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(
        spark,
        {"spark.docketry.bucketBytes": "10000", "spark.sql.shuffle.partitions": "2"},
    ):
        table.upsert(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    assert (
        len(table.read().inputFiles()) > 16
        and table.read().count() == 20_000
        and table.version() == 0
    )


def test_empty_table_preserves_schema(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(
        spark.range(0).withColumn("value", F.lit("x"))
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    assert (
        table.exists()
        and table.read().columns == ["id", "value"]
        and table.find(spark.range(3)).isEmpty()
    )


def test_interrupted_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(4).withColumn("value", F.lit("old")))
    failing_expr = F.when(F.col("id") == 3, F.raise_error("stopped")).otherwise("new")
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(4).withColumn("value", failing_expr))
    # Simulate a killed run, which leaves partial files without a success marker.
    (tmp_path / "000000000001-changes").mkdir(exist_ok=True)
    (tmp_path / "000000000001-changes/part-0.parquet").write_text("cut off")

    assert {row.value for row in table.read().collect()} == {"old"}
    table.upsert(spark.range(1).withColumn("value", F.lit("new")))
    assert dict(table.read().collect()) == {0: "new", 1: "old", 2: "old", 3: "old"}


def test_upserts_commit_when_success_markers_are_disabled(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.upsert(spark.range(2))
        table.upsert(spark.range(3))
    assert table.version() == 1
