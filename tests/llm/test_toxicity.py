"""Tests for toxicity scoring on held-out rows. The generated texts and their insults are synthetic."""

import itertools
import math
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from docketry.llm import queries, toxicity
from tests.llm.corpus import (
    documents,
    assign_fold,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_rows, collect_rows

SYLLABLES = "ka lo mi nu".split()


def generate_text(rng: random.Random, doc_id: int) -> str:
    """Generate a text. Every fourth document gets a toxic word or a toxic bigram of individually harmless words."""
    words = [
        *random_text(rng, rng.randint(20, 150), SYLLABLES).split(),
        "wet",
        "blanket",
    ]
    rng.shuffle(words)
    text = " ".join(words).replace("wet blanket", "blanket wet")
    return text + {0: " You GRUMBLEWORT!", 4: " wet blanket."}.get(doc_id % 8, "")


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [(n, generate_text(rng, n)) for n in range(600)]
    # Many near-duplicates of one toxic text must not cause its harmless words to be learned as toxic.
    rows += [
        (n, f"a quiet teapot grumblewort {random_text(rng, 9, SYLLABLES)}")
        for n in range(600, 1000, 4)
    ]
    label_rows = [
        *((n, int(n % 4 == 0)) for n, _ in rows),
        (None, 1),
        (1, None),
        (0, 0),
        (10**6, 1),
    ]
    return toxicity.train_toxicity_model(
        with_clashing_columns(documents(spark, rows + rows[:9])),
        labels(spark, label_rows),
    )


def test_detects_toxic_words_and_phrases_in_unseen_texts(spark, model):
    rng = random.Random(1)
    rows = [*((n, generate_text(rng, n)) for n in range(200)), (201, "a quiet teapot")]
    scored = toxicity.score_toxicity(documents(spark, rows), model)
    assert dict(collect_sorted_tuples(scored, "doc_id", "predicted")) == {
        n: int(n % 4 == 0) for n, _ in rows
    }


def tokenize(text: str) -> list[str]:
    return ["", "", *re.findall("[a-z0-9]+", text.lower()), ""]


def fit_reference_models(
    texts: list[tuple[str, int]], min_count: int = 4, discount: float = 0.75
):
    """Return the vocabulary and a function computing P(word | context) for the non-toxic and toxic classes."""
    predecessors = defaultdict(lambda: [set(), set()])
    docs_by_ngram = defaultdict(lambda: [set(), set()])
    for text, label in texts:
        tokens = tokenize(text)
        for predecessor, context, word in zip(tokens, tokens[1:], tokens[2:]):
            predecessors[context, word][label].add(predecessor)
            for ngram in word, (context, word):
                docs_by_ngram[ngram][label].add(text)
    n_docs = np.bincount([label for _, label in texts])
    bigram_counts = {
        bigram: np.array(list(map(len, seen))) for bigram, seen in predecessors.items()
    }
    continuation_counts, context_counts, context_totals = (
        defaultdict(int) for _ in range(3)
    )
    for (context, word), count in bigram_counts.items():
        continuation_counts[word] += count > 0
        context_totals[context] += count.sum()
        for token in context, word:
            context_counts[token] += count

    def smooth_class_counts(counts: dict, context_counts: dict, class_ratio_fn) -> dict:
        frequent_keys = [
            key for key in counts if context_counts[key].sum() >= min_count
        ]
        totals = sum(counts.values())
        smoothed = {}
        for key in frequent_keys:
            evidence = np.minimum(
                context_counts[key], list(map(len, docs_by_ngram[key]))
            )
            rates, prior_counts = evidence / n_docs, counts[key].sum() * class_ratio_fn(
                key
            )
            log_odds = sum(
                n * math.log(rate * n_docs.sum() / evidence.sum())
                for n, rate in zip(evidence, rates)
                if n
            )
            mix_weight = (rates.max() >= 2 * rates.min()) / (
                1 + (len(frequent_keys) + 1) * math.exp(-log_odds)
            )
            smoothed[key] = (1 - mix_weight) * prior_counts + mix_weight * counts[
                key
            ] * totals.sum() / totals
        return smoothed

    word_counts = smooth_class_counts(continuation_counts, context_counts, lambda _: 1)
    pooled_counts = {word: continuation_counts[word].sum() for word in word_counts}
    pooled_counts[None] = (
        sum(continuation_counts.values()).sum() + 1 - sum(pooled_counts.values())
    )
    word_counts[None] = np.full(2, pooled_counts[None])
    discounted_probs = {
        word: np.maximum(count - discount, 0) / sum(word_counts.values())
        for word, count in word_counts.items()
    }
    pooled_probs = {
        word: count / sum(pooled_counts.values())
        for word, count in pooled_counts.items()
    }
    unigram_probs = {
        word: discounted_probs[word]
        + (1 - sum(discounted_probs.values())) * pooled_probs[word]
        for word in word_counts
    }
    counts_by_context = defaultdict(dict)
    for (context, word), count in smooth_class_counts(
        bigram_counts,
        bigram_counts,
        lambda bigram: unigram_probs[bigram[1]] / pooled_probs[bigram[1]],
    ).items():
        counts_by_context[context][word] = count

    def predict_probs(context: str, word: str | None) -> np.ndarray:
        counts = counts_by_context[context]
        total = np.maximum(
            context_totals[context]
            + sum(
                counts[other] - bigram_counts[context, other].sum() for other in counts
            ),
            1,
        )
        discounted = {
            other: np.maximum(count - discount, 0) / total
            for other, count in counts.items()
        }
        return discounted.get(word, 0) + (
            1 - sum(discounted.values())
        ) * unigram_probs.get(word, unigram_probs[None])

    return list(word_counts), predict_probs


@pytest.mark.parametrize("max_local_events", [50, 10**6])
def test_margins_match_reference_kneser_ney_for_any_broadcast_limit(
    spark, max_local_events
):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, n)) for n in range(120)]
    vocabulary, predict_probs = fit_reference_models(
        [(text, int(n % 4 == 0)) for n, text in rows[:100]]
    )
    for context in "wet", "you", "kaka", "unheard":
        assert sum(
            predict_probs(context, word) for word in vocabulary
        ) == pytest.approx([1, 1])

    def expected_margin(text: str | None) -> float:
        bigrams = itertools.pairwise(tokenize(text or "")[1:])
        return np.mean([np.diff(np.log(predict_probs(*bigram))) for bigram in bigrams])

    rows += [(200, None), (201, "never seen before"), rows[0]]
    docs = with_clashing_columns(documents(spark, rows))
    train_labels = labels(spark, ((n, int(n % 4 == 0)) for n in range(100)))
    model = toxicity.train_toxicity_model(
        docs, train_labels, max_local_events=max_local_events
    )
    scored = sorted(
        collect_sorted_tuples(
            toxicity.score_toxicity(docs, model, max_local_events=max_local_events),
            "doc_id",
            "margin",
        )
    )
    assert [value for _, value in scored] == pytest.approx(
        [expected_margin(text) for _, text in sorted(rows)], abs=1e-9
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    toxicity.save_model(model, str(tmp_path / "model"))
    docs = documents(spark, [(1, "you grumblewort")])
    loaded = toxicity.load_model(spark, str(tmp_path / "model"))
    assert (
        toxicity.score_toxicity(docs, loaded).collect()
        == toxicity.score_toxicity(docs, model).collect()
    )


def test_handles_edge_case_rows(spark, model):
    long_text = random_text(random.Random(2), 150_000, SYLLABLES)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "?!"),
        (3, long_text),
        (4, long_text + " grumblewort" * 3000),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    scored = (
        toxicity.score_toxicity(docs, model)
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert len(scored) == 6 and all(
        0 <= row.score <= 1 and row.predicted == (row.doc_id == 4) for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in (None, 1, 2)}) == 1
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "marks, score", [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 0), (2, 1)], 1 / 2)]
)
def test_scores_fall_back_to_prior_with_minimal_training_data(spark, marks, score):
    docs = documents(spark, [(1, None), (2, ""), (3, "word")])
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels(spark, marks))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 3)


def test_query_on_held_out_labels(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, large_dir))
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    held_out = pd.DataFrame(
        [
            row | {"toxic": true_labels.get(row["doc_id"])}
            for row in rows
            if row["held_out"]
        ]
    )
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
