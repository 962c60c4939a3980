"""Tests that the burst trie matches a reference trie at any burst threshold. All chat turns are synthetic."""

import random

import pytest

from docketry.llm import prefix_trie
from tests.llm.corpus import collect_sorted_tuples, with_clashing_columns
from tests.llm.plain_conversations import (
    group_by_conversation,
    build_trie_nodes,
    create_turns_df,
)
from tests.support import assert_same_rows


def build_nodes(turns, conversations=None, **options):
    return prefix_trie.with_end_digests(
        prefix_trie.build_prefix_trie(turns, conversations, **options)
    ).drop("turn_id")


def expected_nodes(rows, empty_conv_ids=()):
    paths = {
        conv_id: [row[1:] for row in conv_rows]
        for conv_id, conv_rows in group_by_conversation(rows).items()
    }
    return build_trie_nodes(dict.fromkeys(empty_conv_ids, []) | paths)


def make_branching_rows() -> list[tuple]:
    rng = random.Random(0)
    messages = [("user", "hi"), ("user", "😀 é"), ("assistant", "hi"), ("use", "rhi")]
    conv_ids = rng.sample(range(-100_000, 100_000), 250)
    return [
        (n, turn, *rng.choices(messages, [8, 2, 1, 1])[0])
        for n in conv_ids
        for turn in range(rng.randint(1, 7))
    ]


def test_trie_matches_hand_computed_example(spark):
    texts = {
        5: ["Hello.", "Yes?"],
        3: ["Hello.", "Yes?", "Bye"],
        9: ["Hello.", "No"],
        4: ["Hello."],
        7: ["Hi"],
    }
    turns = create_turns_df(
        spark,
        [(n, turn, "user", text) for n in texts for turn, text in enumerate(texts[n])],
    )
    trie = prefix_trie.build_prefix_trie(turns)
    columns = "text conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
    assert collect_sorted_tuples(
        prefix_trie.with_last_turns(trie.nodes, turns), *columns
    ) == [
        ("Bye", 3, 3, 3, 1, 0, 1, 0),
        ("Hello.", 3, 1, 3, 4, 2, 2, 22),
        ("Hi", 7, 1, 3, 1, 0, 1, 0),
        ("No", 9, 2, 3, 1, 0, 1, 0),
        ("Yes?", 3, 2, 3, 2, 1, 1, 4),
        (None, 3, 0, None, 5, 2, 3, 22),
    ]
    expected_ends = [(3, 1, [4]), (3, 2, [5]), (3, 3, [3]), (7, 1, [7]), (9, 2, [9])]
    assert (
        collect_sorted_tuples(trie.ends, "conv_id", "depth", "conv_ids")
        == expected_ends
    )


@pytest.mark.parametrize("max_container_turns", [0, 25, 10**6])
def test_trie_is_independent_of_container_size(spark, max_container_turns):
    rows = make_branching_rows()
    empty_conv_ids = [-200_000, 200_000]
    conversations = spark.createDataFrame(
        [(n,) for n in (*empty_conv_ids, rows[0][0], None)], "conv_id long"
    )
    nodes = build_nodes(
        create_turns_df(spark, rows),
        conversations,
        max_container_turns=max_container_turns,
    )
    assert_same_rows(nodes, expected_nodes(rows, empty_conv_ids))


def test_conversations_too_long_for_a_task_are_sliced(spark, as_if_large):
    rows = [
        (n, turn, "user", "x" * (1 + (turn == 60 + n)))
        for n in (1, 2, 3)
        for turn in range(100 - 15 * n)
    ]
    rows += [(n, turn, "user", "x") for n in range(4, 30) for turn in range(n % 5)]
    assert_same_rows(
        build_nodes(create_turns_df(spark, rows), max_container_turns=12),
        expected_nodes(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, 7, "", ""),
        (2, 9, "user", long_text),
    ]
    rows += [
        (3, 1, "user", "again"),
        (3, 1, "user", "again"),
        (4, 1, "user", "again"),
        (None, 0, "user", "lost"),
    ]
    assert_same_rows(
        build_nodes(with_clashing_columns(create_turns_df(spark, rows))),
        expected_nodes(rows),
    )
    assert build_nodes(create_turns_df(spark, [])).isEmpty()


def test_duplicate_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes = prefix_trie.build_prefix_trie(create_turns_df(spark, rows)).nodes
    assert collect_sorted_tuples(nodes, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]
