"""Test the Jaccard similarity join against a brute-force all-pairs comparison, and check LSH forest recall."""

import random
from collections import Counter

import numpy as np
import pytest

from docketry.errors import InvalidConfigError
from docketry.llm import jaccard_join, jaccard_links, lsh_forest, queries, queries_sql
from docketry.sources.storage import Scratch
from tests.brute_force import connected_components
from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, run_sql

RESULT_COLUMNS = "doc_id", "class_id", "class_size", "n_links", "kept"


def brute_force_jaccard_join(texts: list[str]) -> list[tuple]:
    word_lists = [words_of(text.lower()) for text in texts]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    edges = [
        (i, j)
        for i, a in enumerate(shingle_sets)
        for j, b in enumerate(shingle_sets)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    components = connected_components(edges)
    degrees = Counter(i for i, _ in edges)
    rows = (
        (
            i,
            min(components[i]),
            len(components[i]),
            degrees[i] - 1,
            i == min(components[i]),
        )
        for i in range(len(texts))
    )
    return sorted(rows, key=repr)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_same_rows(result_df, run_sql(queries_sql.NEAR_DUPLICATES, sample_dir))


def test_finds_all_similar_pairs_when_large_group_spans_many_tiles(spark):
    rng = random.Random(1)
    original = random_text(rng, 150)
    long_text = random_text(rng, 500).split()
    boilerplate = random_text(rng, 40)
    texts = [apply_random_edits(rng, original, rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(long_text[start : start + 100]) for start in range(0, 400, 8)]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(60))}" for _ in range(80)]
    # Boundary case: sharing 80 of 100 shingles meets the similarity threshold, but 79 does not.
    boundary_words = random_text(rng, 104).split()
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]).upper(),
        " ".join(boundary_words[-83:]),
    ]
    rng.shuffle(texts)
    result_df = jaccard_join.find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=8000
    )
    assert collect_sorted_tuples(
        result_df, *RESULT_COLUMNS
    ) == brute_force_jaccard_join(texts)


@pytest.fixture
def n_tiled(monkeypatch) -> list[int]:
    """Record the number of rows that each join sends to tiled pairwise comparison."""
    original_tiles, counts = jaccard_links._tiles, []
    monkeypatch.setattr(
        jaccard_links,
        "_tiles",
        lambda sets_df: counts.append(original_tiles(sets_df).count())
        or original_tiles(sets_df),
    )
    return counts


def test_skips_pairwise_comparison_for_page_variants_and_shared_passages(
    spark, n_tiled
):
    rng = random.Random(3)
    page = random_text(rng, 150)
    passage = random_text(rng, 100)
    texts = [
        *(f"{page} visitor {n}" for n in range(1000)),
        *(f"{passage} {random_text(rng, 40)}" for _ in range(1000)),
    ]
    result_df = jaccard_join.find_near_duplicates(
        documents(spark, enumerate(texts)), block_shingles=8000
    )
    expected = [
        (n, 0, 1000, 999, n == 0) if n < 1000 else (n, n, 1, 0, True)
        for n in range(2000)
    ]
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == sorted(
        expected, key=repr
    )
    assert n_tiled == [0]


def test_prefix_collision_rate_matches_recall_model():
    forest = lsh_forest.plan_forest(0.8, 0.9999, 40)
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**64, size=(3000, 100), dtype=np.uint64)
    offsets = np.arange(3001) * 90
    left, right = (
        forest.paths(subset.ravel(), offsets)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    for level, n_spare_trees in enumerate(forest.spare_trees):
        collision_counts = ((left ^ right) >> (2 + 8 * level) == 0).sum(axis=1)
        collision_prob = 0.8 ** (forest.depth - level)
        assert collision_counts.mean() == pytest.approx(40 * collision_prob, rel=0.02)
        assert collision_counts.var() == pytest.approx(
            40 * collision_prob * (1 - collision_prob), rel=0.1
        )
        assert collision_counts.min() > n_spare_trees


def test_prefix_depth_decreases_as_target_recall_increases():
    depths = [
        lsh_forest.plan_forest(0.8, recall, 40).depth
        for recall in (0.9, 0.99, 0.9999, 0.99999999)
    ]
    assert depths == sorted(set(depths), reverse=True)
    with pytest.raises(InvalidConfigError, match="cannot reach"):
        lsh_forest.plan_forest(0.2, 0.9999, 4)


def test_sets_sharing_only_boilerplate_skip_candidate_search(spark):
    forest = lsh_forest.plan_forest(0.8, 0.9999, 40)
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**64, size=(2000, 120), dtype=np.uint64)
    shingles[:, :40] = shingles[0, :40]
    paths = forest.paths(shingles.ravel(), np.arange(2001) * 120)
    sets_df = spark.createDataFrame(
        list(enumerate(paths.tolist())), "set_id long, paths array<long>"
    )
    with Scratch(spark) as scratch:
        nodes = lsh_forest.find_shared_nodes(sets_df, forest, scratch).collect()
    assert len({node.set_id for node in nodes}) > 500
    assert len({node.set_id for node in nodes if node.searches}) <= 2


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 200_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (4, "A\nb"),
        (4, "A\nb"),
        (4, "a b c"),
        (None, "a b c"),
        (None, "z"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*rows, (6, long_text), (5, "new start " + long_text)])
    )
    assert collect_sorted_tuples(
        jaccard_join.find_near_duplicates(docs_df), *RESULT_COLUMNS
    ) == [
        (1, 1, 2, 1, True),
        (2, 1, 2, 1, False),
        (3, 3, 3, 2, True),
        (4, 3, 3, 2, False),
        (4, 3, 3, 2, False),
        (4, 4, 2, 1, True),
        (5, 5, 2, 1, True),
        (6, 5, 2, 1, False),
        (None, 4, 2, 1, False),
        (None, None, 1, 0, True),
    ]
    assert jaccard_join.find_near_duplicates(docs_df.limit(0)).isEmpty()
