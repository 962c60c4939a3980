"""Tests for PPM and the unigram baseline against symbol-by-symbol reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pytest

from docketry.llm import ppm, queries
from docketry.llm.event_scores import score_texts
from tests.llm.corpus import documents, assign_fold, random_text, with_clashing_columns
from tests.support import assert_same_rows, read_rows


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def count_context_bytes(text: str | None, order: int) -> Counter:
    data = b"\xff" * order + b" ".join(tokens(text)) + b"\xff"
    return Counter(
        (data[pos - order : pos], data[pos]) for pos in range(order, len(data))
    )


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for (context, symbol), count in count_context_bytes(text, order).items():
                for start in range(order + 1):
                    self.trie[context[start:]][symbol] += count

    def probability(self, context, symbol):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            if counts := self.trie.get(context[start:]):
                total = (
                    sum(
                        count - 0.5
                        for other, count in counts.items()
                        if other not in excluded
                    )
                    + len(counts) / 2
                )
                if symbol in counts:
                    return escape_prob * (counts[symbol] - 0.5) / total
                excluded, escape_prob = (
                    excluded | counts.keys(),
                    escape_prob * len(counts) / 2 / total,
                )
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in count_context_bytes(text, self.order).items()
        )


def test_reference_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra abra", "cadabra"], 3)
    for context in (b"abr", b"xbr", b"xyz", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, max_local_events", [(0, 5), (3, 0), (6, 200)])
def test_scores_match_reference_for_any_broadcast_limit(spark, order, max_local_events):
    rng = random.Random(order)
    train_texts = [random_text(rng, rng.randrange(80)) for _ in range(30)] + [
        None,
        "Twice",
        "Twice",
    ]
    rows = [
        *enumerate(train_texts),
        (None, ""),
        (None, "never \t SEEN 😀\0"),
        (1, random_text(rng, 50)),
        (1, train_texts[1]),
    ]
    model = ppm.train_ppm(
        with_clashing_columns(documents(spark, enumerate(train_texts))), order
    )
    docs = with_clashing_columns(documents(spark, rows))
    scored = score_texts(docs, {"ppm": model}, max_local_events=max_local_events)
    reference = ReferencePpm(train_texts, order)
    expected = [
        {"doc_id": doc_id, "log10_p": reference.score(text)} for doc_id, text in rows
    ]
    assert_same_rows(scored.select("doc_id", "ppm.log10_p"), expected)


def test_trains_and_scores_very_long_text_without_truncation(spark):
    texts = ["short", "a long refrain " * 160_000 + "with a new end", "after"]
    docs = documents(spark, enumerate(texts), n_partitions=1)
    scored = score_texts(docs, {"ppm": ppm.train_ppm(docs)}, max_local_events=20)
    reference = ReferencePpm(texts, 4)
    expected = [
        {"doc_id": doc_id, "log10_p": reference.score(text)}
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored.select("doc_id", "ppm.log10_p"), expected)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "abc")])
    unigrams, n_tokens = ppm.train_unigrams(docs.limit(0))
    models = {"words": unigrams, "bytes": ppm.train_ppm(docs.limit(0))}
    (row,) = score_texts(docs, models).collect()
    assert (
        n_tokens == 0
        and row.words == (2, 0, 0.0)
        and row.bytes == (4, 0, pytest.approx(4 * math.log10(1 / 256)))
    )
    assert score_texts(docs.limit(0), models).isEmpty()


def test_query_matches_reference_models(spark, tiny_dir):
    docs = read_rows(tiny_dir, "documents")
    train_texts = [row["text"] for row in docs if assign_fold(row["doc_id"], 7) != 2]
    counts = Counter(token for text in train_texts for token in [*tokens(text), None])
    reference = ReferencePpm(train_texts, 4)
    total = counts.total() + len(counts) + 1

    def expected_row(row):
        token_counts = [counts[token] for token in [*tokens(row["text"]), None]]
        return {
            "doc_id": row["doc_id"],
            "held_out": assign_fold(row["doc_id"], 7) == 2,
            "n_tokens": len(token_counts),
            "n_known": sum(count > 0 for count in token_counts),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((count + 1) / total) for count in token_counts
            ),
            "score": reference.score(row["text"]),
        }

    assert_same_rows(
        queries.text_likelihoods(spark, tiny_dir).drop("bits_per_byte"),
        list(map(expected_row, docs)),
    )
