"""Language identification with a byte-level bidirectional GRU. Inference reads full texts and needs no shuffle.

In addition to the training languages, the network learns an "unknown" class from scrambled copies of the training
examples. Unknown languages and junk therefore get low scores instead of matching the nearest known language.
"""

import itertools
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm import byte_gru
from docketry.llm.rows import sanitize_text, with_struct_fields
from docketry.llm.words import (
    concat_with_delimiters,
    iter_text_slices,
    sizes_to_offsets,
    sum_groups,
)
from docketry.operators.groups import top_per_key
from docketry.session import limit_arrow_batch_size
from docketry.sources.storage import materialize

UNDETERMINED = "und"

# Segment size for ``segment_score``, which picks the best language for each segment.
SEGMENT_BYTES = 128

# Training shuffles the texts in fixed-length character chunks and unrolls the network one window of bytes at a time.
_PIECE_CHARS = 200
_WINDOW_BYTES = 128
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.03

# Prior odds of a given known language against the unknown class. Training samples both equally often.
_KNOWN_LANGUAGE_ODDS = 5

_VOWELS = frozenset("aeiouy")

# Code point range, from Greek to Hangul, that synthetic alphabets are drawn from.
_SCRIPT_CODE_POINT_RANGE = 0x370, 0xD000

# Bytes included in pooling: a-z and every byte of a non-ASCII character.
_BYTE_POOLING_WEIGHTS = np.array(
    [
        chr(byte).islower() if byte < 128 else byte != byte_gru.PAD
        for byte in range(256)
    ],
    np.float32,
)

_PAD = bytes([byte_gru.PAD])


class LanguageModel(NamedTuple):
    """The trained languages in alphabetical order, and the network weights (``None`` if there are no languages).

    The network's last label is the unknown class.
    """

    languages: list[str]
    weights: byte_gru.Weights | None


def _sample_examples(
    docs: DataFrame, max_examples: int, text_col: str, lang_col: str
) -> list[tuple[str, str]]:
    """Sample up to ``max_examples`` distinct full texts that contain a letter, round-robin across languages.

    Rows are selected by text hash, so the sample does not depend on how the table is partitioned.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    usable = labelled.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    ).withColumn("draw", F.xxhash64("text"))
    hashes = materialize(usable.select("lang", "draw").distinct())
    # Hashes are uniform, so a frequent language's lowest ones fall in a known part of the range. Rank only that part.
    top_langs = F.broadcast(
        hashes.groupBy("lang").count().orderBy(F.desc("count")).limit(max_examples)
    )
    is_low = (F.col("draw") / 2.0**64 + 0.5) * F.zeroifnull(
        "count"
    ) <= 2 * max_examples + 100
    ranked = top_per_key(
        hashes.join(top_langs, "lang", "left").where(is_low),
        ["lang"],
        ["draw"],
        max_examples,
        "place",
    )
    sampled = usable.join(
        F.broadcast(ranked.orderBy("place", "lang").limit(max_examples)),
        ["lang", "draw"],
    )
    return sorted(map(tuple, sampled.select("lang", "text").distinct().collect()))


def _make_negative_example(chunk: str, rng: np.random.Generator) -> str:
    """Scramble a chunk by permuting vowels and consonants separately, permuting all letters, or changing its script."""
    letters, strategy = sorted(
        {*filter(str.isalpha, chunk.lower()), *string.ascii_lowercase}
    ), rng.integers(4)
    if strategy == 0:
        base_code_point = int(np.exp(rng.uniform(*np.log(_SCRIPT_CODE_POINT_RANGE))))
        replacements = [
            chr(base_code_point + offset) for offset in rng.permutation(len(letters))
        ]
    else:
        replacements = rng.permutation(letters).tolist()
    if strategy > 1:
        letters, replacements = (
            sorted(alphabet, key=_VOWELS.__contains__)
            for alphabet in (letters, replacements)
        )
    return chunk.lower().translate(str.maketrans(dict(zip(letters, replacements))))


def _build_epoch_batches(
    pools: list[list[str]], rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build one epoch of (bytes, labels) batches covering every chunk, oversampling the rarer languages.

    Chunks are concatenated in random order so that the network learns to label positions rather than whole windows.
    """
    batch_bytes = _WINDOW_BYTES * _TRAINING_BATCH
    quota = max(sum(map(len, pools)) // len(pools), _TRAINING_BATCH)
    examples = [
        (chunk, label)
        for label, pool in enumerate(pools)
        for chunk in itertools.islice(itertools.cycle(pool), max(len(pool), quota))
    ]
    examples += [
        (_make_negative_example(examples[i][0], rng), len(pools))
        for i in rng.choice(len(examples), quota)
    ]
    rng.shuffle(examples)
    encoded = [
        chunk.encode().lower() + _PAD * (len(chunk) < _PIECE_CHARS)
        for chunk, _ in examples
    ]
    codes = np.frombuffer(b"".join(encoded), np.uint8)
    labels = np.repeat(
        np.array([label for _, label in examples], np.int16), list(map(len, encoded))
    )
    shape = -(-len(codes) // batch_bytes), _TRAINING_BATCH, _WINDOW_BYTES
    return list(
        zip(*(np.resize(values, shape).swapaxes(1, 2) for values in (codes, labels)))
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 800,
    n_hidden: int = 16,
    min_updates: int = 150,
    text_col: str = "text",
    lang_col: str = "lang",
    seed: int = 0,
) -> LanguageModel:
    """Train the network on labelled rows using truncated backpropagation through time.

    ``max_examples`` caps the number of training rows. Every byte of their texts is used, and small samples run for
    extra epochs until there have been ``min_updates`` updates. Rows with a null language or no letters are ignored, and
    duplicates count once. With no usable rows, the model has no languages. Increase ``max_examples`` and ``n_hidden``
    for more than a dozen languages.
    """
    pools: dict[str, list[str]] = {}
    for language, text in _sample_examples(docs, max_examples, text_col, lang_col):
        pools.setdefault(language, []).extend(
            text[i : i + _PIECE_CHARS] for i in range(0, len(text), _PIECE_CHARS)
        )
    if not pools:
        return LanguageModel([], None)
    rng, batches = np.random.default_rng(seed), []
    while len(batches) < max(min_updates, 1):
        batches += _build_epoch_batches(list(pools.values()), rng)
    weights = byte_gru.init_weights(n_hidden, len(pools) + 1, rng)
    weights = byte_gru.fit(weights, batches, len(batches), _LEARNING_RATE)
    weights.bias[-1] -= np.log(_KNOWN_LANGUAGE_ODDS)
    return LanguageModel(list(pools), weights)


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes, with A-Z lowercased and ``PAD`` after each text, and the text offsets."""
    data, offsets = concat_with_delimiters(texts, after=_PAD)
    return np.frombuffer(data.lower(), np.uint8), offsets


def _pool_probabilities(
    weights: byte_gru.Weights, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Mean-pool probabilities over each text's letter bytes, for each language and for each segment's best language."""
    codes, offsets = _encode_texts(texts)
    segments = [
        np.arange(start, end, SEGMENT_BYTES)
        for start, end in itertools.pairwise(offsets)
    ]
    bounds, end = np.concatenate([*segments, offsets[-1:]]), 0
    sums = np.zeros((len(bounds) - 1, len(weights.bias)), np.float32)
    for probs in byte_gru.label_stream(weights, codes):
        start, end = end, end + probs.shape[1]
        probs *= _BYTE_POOLING_WEIGHTS.take(codes[start:end])
        first = bounds.searchsorted(start, "right") - 1
        last = bounds.searchsorted(end)
        sums[first:last] += sum_groups(
            probs.T, bounds[first : last + 1].clip(start, end) - start, np.float32
        )
    segment_offsets = sizes_to_offsets(list(map(len, segments)))
    totals, best = (
        sum_groups(values, segment_offsets, np.float64)
        for values in (sums, sums[:, :-1].max(axis=1))
    )
    normalizer = np.maximum(totals.sum(axis=1), 1e-9)
    return totals[:, :-1] / normalizer[:, None], best / normalizer


def _predict_spans(
    model: LanguageModel, texts: pa.Array
) -> Iterator[list[tuple[str, int, int]]]:
    """Yield each text's runs of characters with the same predicted label, based on each character's first byte."""
    (codes, offsets), names = _encode_texts(texts), [*model.languages, UNDETERMINED]
    chunks = byte_gru.label_stream(model.weights, codes)
    byte_labels = np.concatenate(
        [probs.argmax(axis=0).astype(np.int16) for probs in chunks]
    )
    is_char_start = (codes >> 6 != 2) & (codes != byte_gru.PAD)
    for text_start, text_end in itertools.pairwise(offsets):
        labels = byte_labels[text_start:text_end][is_char_start[text_start:text_end]]
        starts = np.flatnonzero(np.diff(labels, prepend=-1)).tolist()
        yield [
            (names[labels[start]], start, end)
            for start, end in zip(starts, [*starts[1:], len(labels)])
        ]


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the columns that ``identify_languages`` adds. ``text`` must not be null."""

    @F.arrow_udf(
        "lang_pred STRING, score DOUBLE, lang_scores ARRAY<DOUBLE>, segment_score DOUBLE"
    )
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([UNDETERMINED, *model.languages])
        n_languages = len(model.languages)
        for texts in iter_text_slices(batches):
            scores = np.zeros((len(texts), 0))
            segment_scores = np.zeros(len(texts))
            labels = np.zeros(len(texts), int)
            if n_languages:
                scores, segment_scores = _pool_probabilities(model.weights, texts)
                no_letter = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
                    zero_copy_only=False
                )
                labels = 1 + scores.argmax(axis=1)
                scores[no_letter] = segment_scores[no_letter] = labels[no_letter] = 0
            lang_scores = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * n_languages, scores.ravel()
            )
            fields = [
                names.take(labels),
                scores.max(axis=1, initial=0),
                lang_scores,
                segment_scores,
            ]
            yield pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "lang_scores", "segment_score"]
            )

    return predict(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, ``lang_scores`` in the order of ``model.languages``, and ``segment_score``.

    The network classifies every byte and the probabilities are averaged over letters, so a multilingual text's scores
    reflect each language's proportion. One minus their sum is the proportion in no known language. ``segment_score``
    uses each segment's best language, so it stays high when a text quotes another language and is low only when the
    network recognises none. Scores range from 0 to 1. Each text is processed as one sequence, regardless of length.

    Ties go to the first language. The result is ``und`` with scores of 0 if the text is null or has no letters, or if
    the model has no languages. Existing columns with these names are replaced. Rows are scored independently, so
    duplicate rows and empty tables need no special handling.
    """
    return with_struct_fields(docs, predict_language(sanitize_text(text_col), model))


def label_spans(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_spans``, the labels before pooling: each span's ``lang``, ``start`` and ``end`` in code points.

    Spans in no known language are labelled ``und``. There are no spans if the text is null or empty, or if the model
    has no languages. Each text is processed as one sequence, regardless of length. An existing ``lang_spans`` column is
    replaced. Rows are labelled independently, so duplicate rows and empty tables need no special handling.
    """

    @F.arrow_udf("ARRAY<STRUCT<lang: STRING, start: BIGINT, end: BIGINT>>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.list_(
            pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for texts in iter_text_slices(batches):
            yield pa.array(
                _predict_spans(model, texts) if model.languages else [[]] * len(texts),
                arrow_type,
            )

    return with_struct_fields(
        docs, F.struct(predict(sanitize_text(text_col)).alias("lang_spans"))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
    mixed: bool = False,
) -> DataFrame:
    """Keep rows that contain a letter and score at least ``min_score`` in a known language. The schema is unchanged.

    Junk and texts in other languages or scripts are dropped. With ``mixed``, the language may change within a text, so
    translations and long quotations are kept. A model with no languages cannot score texts, so it only drops those
    without a letter.
    """
    text = sanitize_text(text_col)
    if not model.languages:
        return docs.where(text.rlike(r"\p{L}"))
    limit_arrow_batch_size(docs.sparkSession)
    score = predict_language(text, model)["segment_score" if mixed else "score"]
    return docs.where(score >= max(min_score, np.finfo(float).tiny.item()))
