"""Tests for the generic operators against plain Python reference implementations and under key skew."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.operators import graph
from docketry.operators.dictionary import TermFinder
from docketry.operators.groups import block_filter_pushdown, lookup, top_per_key
from docketry.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    previous_value,
    sum_before,
)
from docketry.operators.quantiles import quantile, rank_values
from tests import brute_force
from tests.support import assert_same_rows, executed_plan, collect_rows, settings


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_compute_window_measures(spark, either_path, keys):
    rng = random.Random(1)
    rows = [
        {
            "key": rng.choice(["hot", None, str(rng.randrange(60))]),
            "at": position,
            "n": rng.randrange(9),
        }
        for position in range(200)
    ]
    n = F.col("n")
    groups = OrderedGroups.of(
        spark.createDataFrame(rng.sample(rows, len(rows)), "key string, at int, n int"),
        keys,
        ["at"],
    )
    result = groups.measure(
        before=sum_before(n),
        total=group_sum(n),
        last=previous_value(n),
        next=following(n),
    )

    expected = []
    for group in brute_force.group_rows(rows, "key").values() if keys else [rows]:
        values = [row["n"] for row in group]
        for row, prefix_sum, lag, lead in zip(
            group, accumulate([0, *values]), [None, *values], [*values[1:], None]
        ):
            expected.append(
                row
                | {
                    "before": prefix_sum,
                    "total": sum(values),
                    "last": lag,
                    "next": lead,
                }
            )
    assert_same_rows(result.rows(), expected)


def test_only_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    )
    with settings(
        spark,
        {
            "spark.docketry.maxGroupRows": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        groups = OrderedGroups.of(df, ["key"], ["id"], sized_by=df)
    slice_sizes = [
        row["count"] for row in groups.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 10_000 and max(slice_sizes) < 2000


def test_quantiles_match_numpy(spark, either_path):
    rng = random.Random(2)
    counts = [
        (key, float(value), rng.randint(1, 4))
        for key in range(1, 12)
        for value in rng.sample(range(-50, 50), key)
    ]
    counts_df = spark.createDataFrame(
        [*counts, (1, None, 7), (0, None, 2)], "key int, value double, n long"
    )
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    result_df = (
        rank_values(counts_df, ["key"], "value", "n")
        .groupBy("key")
        .agg(*(quantile("value", p) for p in probabilities))
    )
    for key, *actual in result_df.collect():
        values = [
            value for row_key, value, n in counts if row_key == key for _ in range(n)
        ]
        assert actual == (
            pytest.approx(np.quantile(values, probabilities).tolist())
            if values
            else [None] * len(probabilities)
        )


def test_top_per_key_limits_rows_before_shuffle_for_any_k(spark):
    df = spark.range(5000, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert "Partial" in executed_plan(top_per_key(df, ["key"], ["id"], 3, "place"))
    top_df = top_per_key(df, ["key"], [F.desc("id")], 1200, "place")
    assert_same_rows(
        top_df,
        [
            {"id": n, "key": n % 2, "place": (4999 - n) // 2 + 1}
            for n in range(2600, 5000)
        ],
    )


def test_lookup_triggers_skew_join_where_plain_join_does_not(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in executed_plan(df.join(lookup_df, "key", "left"))
        assert "skew=true" in executed_plan(lookup(df, lookup_df, ["key"]))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(spark, how):
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    )
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salting_only_conf = {
        "spark.docketry.maxGroupRows": "500",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, salting_only_conf):
        joined_df = lookup(df, lookup_df, ["key"], how, sized_by=df)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_block_filter_pushdown_avoids_recomputing_expression(spark):
    digests_df = block_filter_pushdown(
        spark.range(5).select(F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    )
    assert (
        executed_plan(digests_df.where("digest > '5' and digest < 'e'")).count("sha2")
        == 1
    )


@pytest.mark.parametrize(
    "inline, broadcast",
    [(200, 0), (2, 1000), (2, 0)],
    ids=["inline", "automaton", "join"],
)
def test_term_finder_returns_first_occurrence_of_each_term(spark, inline, broadcast):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("ab?😀\n", k=rng.randrange(12))) for _ in range(80)),
    ]
    terms = {
        "",
        *("".join(rng.choices("ab?😀\n", k=rng.randint(1, 4))) for _ in range(40)),
    }
    limits = {
        "spark.docketry.maxInlineTerms": str(inline),
        "spark.docketry.maxBroadcastChars": str(broadcast),
    }
    with settings(spark, limits):
        finder = TermFinder(
            spark.createDataFrame([(term,) for term in terms], "term string")
        )
    expected = [
        {"id": n, "term": term, "first_at": text.index(term) + 1}
        for n, text in enumerate(texts)
        for term in terms
        if text is not None and term in text
    ]
    assert_same_rows(
        finder.find(
            spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text"
        ),
        expected,
    )


def test_connected_components_handles_long_chain_star_self_loop_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(1000, 1000), (1001, 1002), (1002, 1001)]
    )
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    actual = {
        frozenset(row[1])
        for row in components_df.groupBy("component")
        .agg(F.collect_list("node"))
        .collect()
    }
    assert actual == set(brute_force.connected_components(edges).values())


def test_find_roots_handles_deep_chain_and_paths_into_cycles(spark):
    parents = {n: n - 1 if n else None for n in range(130)} | {
        200: 201,
        201: 202,
        202: 200,
        203: 202,
        204: 203,
        300: None,
    }
    roots_df = graph.find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    assert {row.node: (row.root, row.depth) for row in roots_df.collect()} == {
        node: brute_force.walk_to_root(node, parents) for node in parents
    }


@pytest.mark.parametrize("max_paths", [None, 5], ids=["squaring", "single steps first"])
def test_page_rank_matches_linear_system_solution(spark, max_paths):
    hub_edges = {(n, 10) for n in range(5)} | {(10, n) for n in range(11, 16)}
    edges = hub_edges | {(15, 20), (20, 21), (21, 20), (30, 31), (31, 32), (32, 30)}
    nodes_df = spark.range(40).toDF("node")
    ranks_df = graph.page_rank(
        nodes_df,
        spark.createDataFrame(list(edges), "source long, target long"),
        max_paths=max_paths,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        brute_force.page_rank(list(range(40)), edges), rel=1e-9
    )
