"""Tests that shards are contiguous, balanced and gapless, and match a global running sum."""

import itertools
import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm import queries, queries_sql, sharding
from tests.llm.corpus import documents, collect_sorted_tuples, with_clashing_columns
from tests.support import assert_same_rows, read_rows, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def assert_balanced(sharded, n_shards: int) -> list:
    rows = sharded.drop("text").orderBy("shard", "slot").collect()
    sizes = [row.size for row in rows]
    bytes_per_shard = Counter()
    assert [row.offset for row in rows] == [0, *itertools.accumulate(sizes[:-1])]
    for shard, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        for slot, row in enumerate(shard_rows):
            assert row.slot == slot and 0 <= shard < n_shards
            bytes_per_shard[shard] += row.size
    assert all(
        abs(bytes_per_shard[shard] - sum(sizes) / n_shards) <= max(sizes)
        for shard in range(n_shards)
    )
    return rows


def test_query_matches_global_running_sum(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir)
    assert_same_rows(
        result.drop("text_crc32"), run_sql(queries_sql.BALANCED_SHARDS, sample_dir)
    )
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_rows(sample_dir, "documents")
    }
    assert dict(collect_sorted_tuples(result, "doc_id", "text_crc32")) == checksums


def test_heavily_duplicated_row_is_spread_across_shards(spark):
    rng = random.Random(0)
    rows = [(n, "é" * rng.randrange(40)) for n in range(500)] + [
        (250, "the same text")
    ] * 500
    results = [
        sharding.assign_shards(documents(spark, rows, n_partitions), 9)
        for n_partitions in (1, 5)
    ]
    assert [row.doc_id for row in assert_balanced(results[0], 9)] == sorted(
        doc_id for doc_id, _ in rows
    )
    assert collect_sorted_tuples(results[0], "*") == collect_sorted_tuples(
        results[1], "*"
    )


def test_size_times_shard_count_does_not_overflow(spark):
    sharded = sharding.assign_shards(spark.range(1000), 100_000, F.lit(10**14), ["id"])
    assert collect_sorted_tuples(sharded.where("id IN (0, 999)"), "shard") == [
        (50,),
        (99_950,),
    ]


def test_write_shards_preserves_row_order(spark, tmp_path):
    rows = [(n, f"text {n % 50}") for n in range(300)]
    sharded = sharding.assign_shards(
        documents(spark, rows), 3, order=[F.xxhash64("text"), "doc_id"]
    )
    shard_stats = sharding.write_shards(sharded, str(tmp_path / "shards"))
    written_shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        for shard_dir in sorted(tmp_path.glob("shards/shard=*"))
    ]
    assert collect_sorted_tuples(shard_stats, "shard", "n_rows") == list(
        enumerate(map(len, written_shards))
    )
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard)))
        for shard in written_shards
    )
    written_rows = [
        (row["doc_id"], row["text"]) for shard in written_shards for row in shard
    ]
    assert (
        sorted(written_rows) == rows
        and len(list(itertools.groupby(text for _, text in written_rows))) == 50
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (None, "😀"),
        (1, ""),
        (1, ""),
        (2, "x" * 3_000_000),
        (3, "end"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    sharded = sharding.assign_shards(docs, 4)
    assert_balanced(sharded, 4)
    assert collect_sorted_tuples(sharded, "doc_id", "size", "shard", "row") == [
        (1, 16, 0, "row"),
        (1, 16, 0, "row"),
        (2, 3_000_016, 2, "row"),
        (3, 19, 3, "row"),
        (None, 16, 0, "row"),
        (None, 20, 0, "row"),
    ]
    assert sharding.assign_shards(docs.limit(0), 4).isEmpty()
    with pytest.raises(InvalidConfigError):
        sharding.assign_shards(docs, 0)
