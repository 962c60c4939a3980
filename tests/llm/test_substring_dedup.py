"""Tests for substring deduplication by window doubling against a brute-force reference that stores every window."""

import random
from collections import Counter

import pytest

from docketry.llm import queries, queries_sql, substring_dedup
from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, executed_plan, run_sql


def sliding_windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def reference_substring_dedup(texts: list[str], width: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_words": len(words),
                "n_removed": len(removed),
                "kept_text": kept_text,
            }
        )
    return rows


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Build texts from shared excerpts, random words and a two-word vocabulary that makes short windows repeat."""
    rng = random.Random(0)
    source = random_text(rng, 400).split()

    def generate_segment() -> str:
        start = rng.randrange(400)
        excerpt = source[start : start + rng.choice([4, 9, 10, 19, 20, 21, 45, 90])]
        return " ".join(
            rng.choice(
                [
                    excerpt,
                    excerpt,
                    [random_text(rng, 7)],
                    rng.choices("ab", k=30),
                    ["la"] * 25,
                ]
            )
        )

    return [
        "\n ".join(generate_segment() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ] + [" ".join(source)]


def test_query_matches_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_same_rows(result, run_sql(queries_sql.REPEATED_PASSAGES, sample_dir))


@pytest.mark.parametrize("width", [1, 20, 37])
def test_removes_repeats_across_blocks(spark, texts, width):
    result = substring_dedup.remove_repeats(
        documents(spark, enumerate(texts)), width, block_bytes=3000
    )
    assert_same_rows(result, reference_substring_dedup(texts, width))


def test_window_width_doubles_until_no_candidates_remain(spark, texts):
    expected = dict.fromkeys(range(len(texts)), 0)
    for width in (5, 10, 20, 40, 80, 160):
        windows_by_doc = [sliding_windows(words_of(text), width) for text in texts]
        counts = Counter(window for windows in windows_by_doc for window in windows)
        repeat_doc_ids = (
            n
            for n, windows in enumerate(windows_by_doc)
            if any(counts[window] > 1 for window in windows)
        )
        expected |= dict.fromkeys(repeat_doc_ids, width)
    lengths = substring_dedup.repeat_lengths(
        documents(spark, enumerate(texts)), block_bytes=9000
    )
    assert dict(lengths.collect()) == expected and max(expected.values()) == 80


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    first = random_text(rng, 30)
    second = random_text(rng, 20)
    long_text = random_text(rng, 150_000)
    rows = [
        (1, None),
        (2, " \n"),
        (3, first),
        (3, first),
        (None, second),
        (4, second),
        (5, f"{long_text} {first}"),
    ]
    result = substring_dedup.remove_repeats(
        with_clashing_columns(documents(spark, rows)), block_bytes=100
    )
    assert collect_sorted_tuples(result, "doc_id", "n_words", "n_removed") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 30, 0),
        (3, 30, 30),
        (4, 20, 0),
        (5, 150_030, 30),
        (None, 20, 20),
    ]
    plan = executed_plan(result)
    assert "Bucketed: true" in plan and plan.count("- Exchange ") == 1


@pytest.mark.parametrize(
    "rows", [[], [(1, "nothing here is said more than once by anyone at all")]]
)
def test_input_without_repeats_is_unchanged(spark, rows):
    assert (
        collect_sorted_tuples(
            substring_dedup.remove_repeats(documents(spark, rows)),
            "doc_id",
            "kept_text",
        )
        == rows
    )
