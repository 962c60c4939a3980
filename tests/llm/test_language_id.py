"""Tests for GRU gradients and language identification on held-out rows. Generated languages are synthetic."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import byte_gru, language_id, queries
from tests.llm.corpus import (
    documents,
    assign_fold,
    random_text,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tests.support import read_rows, collect_rows

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {"aa": ["abc", "def"], "bb": ["cba", "fed"], "cc": ["жи", "мо"]}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    return random_text(random.Random(seed), n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 40, n), language)
        for n in range(30)
        for language in SYLLABLES
    ]
    rows += [(None, "dd"), ("123", "dd"), ("unlabelled", None), rows[0]]
    docs = with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )
    return language_id.train_language_model(docs, min_updates=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_gru.Weights(
        *(array.astype(float) for array in byte_gru.init_weights(3, 2, rng))
    )
    codes = rng.integers(4, size=(7, 3))
    labels = rng.integers(2, size=(7, 3))
    codes[4:, 0] = byte_gru.PAD
    _, gradients = byte_gru.loss_and_gradients(weights, codes, labels)
    for name, gradient in gradients._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        if name == "embedding":
            # The PAD byte resets the hidden state, so its embedding entries are constants.
            delta[:, :, byte_gru.PAD] = 0
        plus, minus = (
            weights._replace(**{name: getattr(weights, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_diff = (
            byte_gru.loss_and_gradients(plus, codes, labels)[0]
            - byte_gru.loss_and_gradients(minus, codes, labels)[0]
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def reference_probabilities(weights: byte_gru.Weights, text: bytes) -> np.ndarray:
    """Return per-byte class probabilities from an unchunked bidirectional pass in double precision."""
    logits = np.tile(weights.bias.T.astype(float), (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(weights.recurrent.shape[-1])
        for pos in positions:
            input_proj = weights.embedding[direction, :, text[pos]]
            hidden_proj = state @ weights.recurrent[direction]
            reset, update = (
                (np.tanh(input_proj[:2] + hidden_proj[:2]) + 1)
                / 2
                * [[1], [byte_gru.MOST_KEPT]]
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += weights.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    "reluctance, most_kept", [(0, byte_gru.MOST_KEPT), (3, byte_gru.MOST_KEPT), (3, 1)]
)
def test_chunked_parallel_inference_matches_reference(
    monkeypatch, reluctance, most_kept
):
    monkeypatch.setattr(byte_gru, "MOST_KEPT", most_kept)
    rng = np.random.default_rng(0)
    weights = byte_gru.init_weights(4, 3, rng)
    # With a high bias and no cap, the update gate retains state for thousands of steps, across several lanes.
    weights.embedding[:, 1, : byte_gru.PAD] += reluctance
    texts = [
        bytes(rng.integers(97, 123, length).tolist())
        for length in (1, 15_000, 300, 2047, 5000)
    ]
    stream = np.frombuffer(bytes([byte_gru.PAD]).join(texts), np.uint8)
    probs = np.hstack(
        list(byte_gru.label_stream(weights, stream, max_logits=20_000))
    ).T[stream != byte_gru.PAD]
    assert (
        np.abs(
            probs
            - np.vstack([reference_probabilities(weights, text) for text in texts])
        ).max()
        < 1e-4
    )


def test_scores_match_mean_pooled_reference(spark, model):
    texts = [
        f"{generate_text('cc', 300)} 42! {generate_text('aa', 500).upper()}",
        "ab",
        generate_text("bb", 3),
    ]
    predictions = language_id.identify_languages(
        documents(spark, enumerate(texts), 1), model
    )
    for text, (_, scores) in zip(
        texts, collect_sorted_tuples(predictions, "doc_id", "lang_scores"), strict=True
    ):
        codes = text.encode().lower()
        is_letter = [code > 127 or chr(code).isalpha() for code in codes]
        assert scores == pytest.approx(
            reference_probabilities(model.weights, codes)[is_letter].mean(axis=0)[:-1],
            abs=1e-4,
        )


def test_trains_on_text_with_long_numeric_prefix(spark):
    rows = [
        ("12 34 " * 500 + generate_text("cc", 20), "cc"),
        (generate_text("aa", 20), "aa"),
    ]
    model = language_id.train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), min_updates=30
    )
    docs = documents(
        spark,
        [(1, generate_text("aa", 9, seed=1)), (2, generate_text("cc", 9, seed=1))],
    )
    assert collect_sorted_tuples(
        language_id.identify_languages(docs, model), "doc_id", "lang_pred"
    ) == [(1, "aa"), (2, "cc")]


def test_rejects_unknown_languages_and_gibberish(spark, sample_dir):
    known_docs = queries.load(spark, sample_dir, "documents")
    model = language_id.train_language_model(known_docs)
    unknown_texts = [
        "هذا نص باللغة العربية وهو طويل بما فيه الكفاية",
        "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa kirkkaasti järven yllä.",
        "Это русский текст, который достаточно длинный для проверки",
        "这是一个中文句子，用来测试语言识别。",
        "asdkjh qwlekj zxcmnb poiuyt lkjhgf mnbvcx qweasd",
    ]
    docs = documents(spark, enumerate(unknown_texts))
    assert language_id.filter_by_language_score(docs, model, mixed=True).isEmpty()
    assert (
        language_id.filter_by_language_score(known_docs, model, mixed=True).count()
        >= 0.995 * known_docs.count()
    )
    assert {
        lang
        for (lang,) in collect_sorted_tuples(
            language_id.identify_languages(docs, model), "lang_pred"
        )
    } <= {*model.languages}


def test_scores_reflect_language_proportions_of_full_text(spark, model):
    mixed_text = f"{generate_text('aa', 30_000)} {generate_text('bb', 90_000)}"
    (row,) = (
        language_id.identify_languages(documents(spark, [(1, mixed_text)]), model)
        .drop("text")
        .collect()
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert row.lang_pred == "bb" and row.lang_scores == pytest.approx(
        [0.25, 0.75, 0], abs=0.05
    )


def test_spans_label_every_position(spark, model):
    first = generate_text("cc", 30)
    second = generate_text("bb", 30)
    labelled = language_id.label_spans(
        documents(spark, [(1, f"{first} {second}"), (2, None)]), model
    )
    spans, null_text_spans = (
        row.lang_spans for row in labelled.orderBy("doc_id").collect()
    )
    actual = [span.lang for span in spans for _ in range(span.start, span.end)]
    expected = ["cc"] * len(first) + ["bb"] * (1 + len(second))
    assert (
        null_text_spans == []
        and statistics.mean(a == b for a, b in zip(actual, expected, strict=True))
        >= 0.95
    )


def test_label_spans_handles_edge_case_rows(spark, model):
    long_text = generate_text("cc", 20_000)
    docs = documents(
        spark, [(1, ""), (2, "жимо"), (2, "жимо"), (None, long_text)]
    ).withColumn("lang_spans", F.lit(0))
    labelled = language_id.label_spans(with_clashing_columns(docs), model)
    ends = collect_sorted_tuples(labelled, "doc_id", F.array_max("lang_spans.end"))
    assert ends == [(1, None), (2, 4), (2, 4), (None, len(long_text))]
    assert language_id.label_spans(docs.limit(0), model).isEmpty()


def test_handles_edge_case_rows(spark, model):
    mixed_text = " ".join(generate_text(language, 60) for language in SYLLABLES)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 34 €"),
        (None, generate_text("cc", 5)),
        *[(4, generate_text("aa", 5).upper())] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    predictions = language_id.identify_languages(docs, model).withColumn(
        "sure", F.round("score")
    )
    assert collect_sorted_tuples(predictions, "doc_id", "lang_pred", "sure") == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "aa", 1),
        (4, "aa", 1),
        (None, "cc", 1),
    ]
    filtered = language_id.filter_by_language_score(
        with_clashing_columns(documents(spark, [*rows, (5, mixed_text)])), model
    )
    assert filtered.columns == docs.columns and collect_sorted_tuples(
        filtered, "doc_id"
    ) == [(4,), (4,), (None,)]
    assert language_id.identify_languages(docs.limit(0), model).isEmpty()


def test_mixed_mode_keeps_translations_and_drops_interleaved_languages(spark, model):
    translation = "\n".join(generate_text(language, 200) for language in SYLLABLES)
    interleaved = "abcdefabcdef cbafedcbafed жиможи " * 200
    docs = with_clashing_columns(
        documents(
            spark, [(1, translation), (2, interleaved), (3, None), (4, "12 — 34 €")]
        )
    )
    scores = dict(
        collect_sorted_tuples(
            language_id.identify_languages(docs, model), "doc_id", "segment_score"
        )
    )
    assert scores[1] > 0.9 and scores[3] == scores[4] == 0
    filtered = language_id.filter_by_language_score(docs, model, mixed=True)
    assert filtered.columns == docs.columns and collect_sorted_tuples(
        filtered, "doc_id"
    ) == [(1,)]
    assert language_id.filter_by_language_score(docs, model).isEmpty()


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "word"), (2, "42")]).withColumn("lang", F.lit(None))
    model = language_id.train_language_model(docs)
    assert (
        collect_sorted_tuples(
            language_id.identify_languages(docs, model), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_sorted_tuples(
        language_id.filter_by_language_score(docs, model), "doc_id"
    ) == [(1,)]


def test_query_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = collect_rows(queries.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 4) == 2)
        and 0 <= row["score"] <= 1
        for row in rows
    )
    assert len(rows) == len(true_labels)
    assert (
        statistics.mean(
            row["lang_pred"] == true_labels[row["doc_id"]]
            for row in rows
            if row["held_out"]
        )
        >= 0.98
    )
