"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Most of a toxic text is ordinary language. Independently estimated models would differ by chance on every rare word, and
that noise would outweigh the few informative words. Both models therefore back off to the same pooled counts: an n-gram
keeps its class-specific count only to the extent that the evidence shows a class difference, and rare n-grams pass
their probability mass to the shared lower-order model. A text's margin is its per-token log-likelihood ratio.

The models are estimated in Spark and stored as tables. As with any event model, entries that do not fit in task memory
are looked up with a join.
"""

import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.event_scores import MAX_LOCAL_EVENTS, EventModel, score_texts
from docketry.llm.logistic import fit_logistic
from docketry.llm.rows import sanitize_text, with_struct_fields, join_results
from docketry.llm.tables import workspace
from docketry.llm.words import (
    ALPHANUMERIC,
    hash_words,
    iter_text_slices,
    mix64,
    split_words,
    sum_groups,
)
from docketry.operators.groups import lookup
from docketry.sources.storage import (
    Scratch,
    materialize,
    read_text_file,
    write_text_file,
    write_table,
)

DISCOUNT = 0.75

# Sentinel token marking the start and end of a text.
_BOUNDARY = 0

# Minimum frequency ratio between the classes for an n-gram to keep its class-specific counts.
_MIN_CONTRAST = 2.0


class ClassModels(NamedTuple):
    """Both class models in backoff form, stored as tables whose values are [non-toxic, toxic] arrays.

    ``words`` holds each vocabulary ``word``, its probability ``p`` and its ``backoff`` weight as a context. ``bigrams``
    holds ``own_p``, the probability of ``word`` given ``context`` excluding the backoff term. Out-of-vocabulary words
    have probability ``rare_p``.
    """

    words: DataFrame
    bigrams: DataFrame
    rare_p: list[float]


class ToxicityModel(NamedTuple):
    """N-gram weights and calibration parameters. A text's margin is ``rare_margin`` plus the per-token ``log_p`` of its
    n-grams in ``expressions``. Its score is a logistic function of ``asinh((margin - centre) / spread)``.
    """

    expressions: DataFrame
    rare_margin: float
    centre: float = 0.0
    spread: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and per-text offsets of the lowercased alphanumeric tokens, ending each text with a boundary."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    tokens = np.insert(hash_words(words), words.offsets[1:], _BOUNDARY)
    return tokens.view(np.int64), words.offsets + np.arange(len(words.offsets))


def _bigram_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(~left.view(np.uint64)).view(np.int64) + right


def _extract_ngram_events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield event keys and offsets, with one unigram and one bigram event per token."""
    tokens, offsets = _hash_tokens(texts)
    yield np.column_stack(
        [tokens, _bigram_keys(np.roll(tokens, 1), tokens)]
    ).ravel(), 2 * offsets


def _explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per token with its two preceding tokens, flagging first word and bigram occurrences per document."""
    for batch in batches:
        for toxic in (False, True):
            for texts in iter_text_slices(
                [batch["text"].filter(pc.equal(batch["toxic"], toxic))]
            ):
                words, offsets = _hash_tokens(texts)
                contexts = np.roll(words, 1)
                doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
                columns = {
                    "toxic": np.full(len(words), toxic),
                    "before": np.where(
                        contexts == _BOUNDARY, _BOUNDARY, np.roll(words, 2)
                    ).astype(np.int32),
                    "context": contexts,
                    "word": words,
                    "new_word": ~pd.Index(
                        _bigram_keys(doc_indices, words)
                    ).duplicated(),
                    "new_bigram": ~pd.Index(
                        _bigram_keys(doc_indices, _bigram_keys(contexts, words))
                    ).duplicated(),
                }
                yield pa.record_batch(columns)


def _class_array(value_fn: Callable[[int], Column]) -> Column:
    """Build an array column from ``value_fn`` applied to the non-toxic (0) and toxic (1) labels."""
    return F.array(value_fn(0), value_fn(1))


def _class_sums(**values: Column) -> list[Column]:
    def sum_by_class(value: Column) -> Column:
        return _class_array(
            lambda label: F.sum(
                F.when(F.col("toxic") == bool(label), value).otherwise(0)
            )
        )

    return [sum_by_class(value).alias(name) for name, value in values.items()]


def _pooled_count(col_name: str) -> Column:
    return F.col(col_name)[0] + F.col(col_name)[1]


def _discounted_count(count: Column) -> Column:
    return F.greatest(count - DISCOUNT, F.lit(0.0))


def _distinctiveness(vocab_size: int, n_docs: list[int]) -> Column:
    """Return the probability that an n-gram's frequency differs between the classes, under a sparse prior.

    Support is the minimum of the n-gram's document frequency and ``settings``, the number of distinct trigrams it
    occurs in, so neither a single repetitive text nor many near-duplicates can inflate it.
    """
    support = [
        F.least(F.col("settings")[label], F.col("docs")[label]) for label in range(2)
    ]
    rates = [count / n for count, n in zip(support, n_docs)]
    mean_rate = sum(support) / sum(n_docs)
    log_ratio = sum(
        count * F.zeroifnull(F.ln(rate / mean_rate))
        for count, rate in zip(support, rates)
    )
    meets_min_contrast = F.greatest(*rates) >= _MIN_CONTRAST * F.least(*rates)
    return F.when(
        meets_min_contrast, 1 / (1 + (vocab_size + 1) * F.exp(-log_ratio))
    ).otherwise(0.0)


def _smoothed_class_counts(
    distinctiveness: Column, totals: list[int], class_ratio: Column
) -> Column:
    """Rescale each class's count to the pooled total and shrink it towards ``class_ratio`` times the pooled count."""

    def smooth_count(label: int) -> Column:
        scaled = F.col("count")[label] * (sum(totals) / totals[label])
        prior = _pooled_count("count") * class_ratio[label]
        return prior + distinctiveness * (scaled - prior)

    return _class_array(smooth_count)


def _estimate_unigram_model(
    vocab: DataFrame, totals: list[int], n_docs: list[int]
) -> tuple[DataFrame, list[float]]:
    """Estimate unigram probabilities from continuation counts.

    Returns the vocabulary with ``p`` and ``tilt`` (the ratio of ``p`` to the pooled probability), and ``rare_p``. Rare
    and unknown words share one entry. Discounted mass is redistributed according to the pooled distribution.
    """
    counts = _smoothed_class_counts(
        _distinctiveness(vocab.count(), n_docs), totals, F.lit([1.0, 1.0])
    )
    words = vocab.withColumn("own", counts)
    smoothed = F.col("own")
    n_in_vocab, sums, discounted_sums = words.agg(
        F.zeroifnull(F.sum(_pooled_count("count"))),
        _class_array(lambda label: F.zeroifnull(F.sum(smoothed[label]))),
        _class_array(
            lambda label: F.zeroifnull(F.sum(_discounted_count(smoothed[label])))
        ),
    ).first()
    n_total = sum(totals) + 1
    n_rare = n_total - n_in_vocab
    sums = [total + n_rare for total in sums]
    backoff = [
        1 - (discounted + n_rare - DISCOUNT) / total
        for discounted, total in zip(discounted_sums, sums)
    ]

    pooled_p = _pooled_count("count") / n_total
    words = words.withColumn(
        "p",
        _class_array(
            lambda label: _discounted_count(smoothed[label]) / sums[label]
            + backoff[label] * pooled_p
        ),
    )
    rare_p = [
        (n_rare - DISCOUNT) / total + weight * n_rare / n_total
        for total, weight in zip(sums, backoff)
    ]
    return (
        words.withColumn(
            "tilt", _class_array(lambda label: F.col("p")[label] / pooled_p)
        ),
        rare_p,
    )


def estimate_models(sample: DataFrame, min_count: int, scratch: Scratch) -> ClassModels:
    """Fit an interpolated Kneser-Ney model of ``text`` for each value of ``toxic``, backed by scratch tables.

    The models use continuation counts: the number of distinct words that precede each bigram and each word.
    """
    schema = "toxic BOOLEAN, before INT, context BIGINT, word BIGINT, new_word BOOLEAN, new_bigram BOOLEAN"
    bigram_stats = scratch.table(
        sample.mapInArrow(_explode_tokens, schema)
        .groupBy("toxic", "context", "word")
        .agg(
            F.count_distinct("before").alias("count"),
            F.count_if("new_bigram").alias("docs"),
            F.count_if("new_word").alias("word_docs"),
        )
    )
    count = F.col("count")
    smoothed = F.col("own")
    is_frequent = _pooled_count("settings") >= min_count
    n_docs = _class_sizes(sample)
    word_totals, bigram_totals = bigram_stats.agg(
        *_class_sums(words=F.lit(1), bigrams=count)
    ).first()

    tokens = bigram_stats.select(
        "*", F.posexplode(F.array("context", "word")).alias("ends", "token")
    )
    is_target = F.col("ends")
    is_context = 1 - F.col("ends")
    words = tokens.groupBy(F.col("token").alias("word")).agg(
        *_class_sums(
            count=is_target, settings=count, docs=is_target * F.col("word_docs")
        ),
        F.sum(is_context * count).alias("following"),
    )
    words, rare_p = _estimate_unigram_model(
        scratch.table(words.where(is_frequent)), word_totals, n_docs
    )
    words = scratch.table(
        words.select(
            "word", _pooled_count("settings").alias("count"), "following", "p", "tilt"
        )
    )

    # A non-distinctive bigram inherits the class ratio of its last word. Rare bigrams pass all their mass to backoff.
    bigrams = bigram_stats.groupBy("context", "word").agg(
        *_class_sums(count=count, settings=count, docs=F.col("docs"))
    )
    bigrams = scratch.table(bigrams.where(is_frequent))
    counts = _smoothed_class_counts(
        _distinctiveness(bigrams.count(), n_docs), bigram_totals, F.col("tilt")
    )
    with_ratios = lookup(bigrams, words.select("word", "tilt"), ["word"], "inner")
    bigrams = scratch.table(
        with_ratios.select(
            "context",
            "word",
            _pooled_count("count").alias("count"),
            counts.alias("own"),
        )
    )
    contexts = bigrams.groupBy(F.col("context").alias("word")).agg(
        _class_array(lambda label: F.sum(smoothed[label] - count)).alias("surplus"),
        _class_array(lambda label: F.sum(_discounted_count(smoothed[label]))).alias(
            "kept"
        ),
    )
    weight = _class_array(
        lambda label: F.greatest(
            F.col("following") + F.zeroifnull(F.col("surplus")[label]), F.lit(1.0)
        )
    )
    backoff = _class_array(
        lambda label: 1 - F.zeroifnull(F.col("kept")[label]) / weight[label]
    )
    words = scratch.table(
        words.join(contexts, "word", "left").withColumns(
            {"weight": weight, "backoff": backoff}
        )
    )
    with_weights = lookup(
        bigrams,
        words.select(F.col("word").alias("context"), "weight"),
        ["context"],
        "inner",
    )
    bigram_p = _class_array(
        lambda label: _discounted_count(smoothed[label]) / F.col("weight")[label]
    ).alias("own_p")
    words = words.select("word", count, "p", "backoff")
    bigrams = with_weights.select("context", "word", count, bigram_p)
    return ClassModels(words, bigrams, rare_p)


def _log_likelihood_ratios(models: ClassModels) -> tuple[DataFrame, float]:
    """Decompose the toxic vs. non-toxic log-likelihood ratio into additive word and bigram terms.

    A word contributes the log ratios of its probability and its backoff weight; a stored bigram contributes its gain
    over backoff. Word terms are relative to the rare-word ratio, which is also returned, so unknown n-grams add zero.
    """

    @F.arrow_udf("bigint")
    def hash_bigram(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_bigram_keys(left.to_numpy(), right.to_numpy()))

    def log_ratio(value_fn: Callable[[int], Column]) -> Column:
        return F.ln(value_fn(1) / value_fn(0))

    def backoff_prob(label: int) -> Column:
        return F.col("backoff")[label] * F.col("p")[label]

    rare_margin = math.log(models.rare_p[1] / models.rare_p[0])
    bigrams = lookup(
        models.bigrams, models.words.select("word", "p"), ["word"], "inner"
    )
    bigrams = lookup(
        bigrams,
        models.words.select(F.col("word").alias("context"), "backoff"),
        ["context"],
        "inner",
    )
    gain = log_ratio(lambda label: 1 + F.col("own_p")[label] / backoff_prob(label))
    words = models.words.select("word", "count", log_ratio(backoff_prob) - rare_margin)
    ngrams = words.union(bigrams.select(hash_bigram("context", "word"), "count", gain))
    return materialize(ngrams.toDF("key", "count", "log_p")), rare_margin


def _with_margin(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str,
    max_local_events: int,
    columns_fn: Callable[[Column], dict],
) -> DataFrame:
    """Compute each text's margin and add the columns that ``columns_fn`` derives from it."""
    if model.expressions.count() > max_local_events:
        event_model = EventModel(
            _extract_ngram_events,
            model.expressions,
            lambda keys: keys.withColumn("log_p", F.lit(0.0)),
        )
        join_key = F.sha2(sanitize_text(text_col), 256).alias("row_key")
        sums = score_texts(
            docs.select(join_key, text_col),
            {"sum": event_model},
            "row_key",
            text_col,
            max_local_events,
        )
        margin = model.rare_margin + 2 * F.col("sum.log10_p") / F.col("sum.n_events")
        return join_results(
            docs, join_key, sums.dropDuplicates(["row_key"]), **columns_fn(margin)
        )

    ngrams = model.expressions.select("key", "log_p").toArrow()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (ngrams["key"].to_numpy(), np.append(ngrams["log_p"], 0.0))
    )

    @F.arrow_udf("double")
    def mean_log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = pd.Index(broadcast_model.value[0])
        log_ratios = broadcast_model.value[1]
        for texts in iter_text_slices(batches):
            for keys, offsets in _extract_ngram_events(texts):
                yield pa.array(
                    sum_groups(log_ratios[index.get_indexer(keys)], offsets, np.float64)
                    / np.diff(offsets)
                )

    new_columns = columns_fn(
        model.rare_margin + 2 * mean_log_ratio(sanitize_text(text_col))
    )
    return with_struct_fields(
        docs, F.struct(*(column.alias(name) for name, column in new_columns.items()))
    )


def _class_sizes(df: DataFrame) -> list[int]:
    return list(df.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5000,
    min_count: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_local_events: int = MAX_LOCAL_EVENTS,
) -> ToxicityModel:
    """Train both class models on the full text of the documents labelled 1 (toxic) or 0 in ``labels``.

    Up to ``max_per_class`` labelled documents per class are sampled by id hash, and score calibration is reweighted to
    the original class proportions. N-grams that occur in fewer than ``min_count`` distinct trigrams are treated as
    rare. Model size is unbounded, and the result does not depend on ``max_local_events``.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Duplicates count once, and only
    one text is used per id. If either class has no documents, the model scores every text with the fraction of toxic
    labels, smoothed with pseudocounts of one toxic and two non-toxic labels.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
    ).dropna()
    with workspace(docs.sparkSession) as scratch:
        doc_labels = scratch.table(
            valid_labels.groupBy("id")
            .agg(F.max("toxic").alias("toxic"))
            .join(texts, "id", "left_semi")
        )
        n_labelled = _class_sizes(doc_labels)
        if not all(n_labelled):
            empty_ngrams = docs.sparkSession.range(0).selectExpr(
                "id AS key", "id AS count", "0D AS log_p"
            )
            return ToxicityModel(
                empty_ngrams,
                0.0,
                intercept=math.log((n_labelled[1] + 1) / (n_labelled[0] + 2)),
            )

        class_samples = (
            doc_labels.where(condition).orderBy(F.xxhash64("id")).limit(max_per_class)
            for condition in ("toxic", "NOT toxic")
        )
        sampled_docs = texts.join(F.broadcast(DataFrame.union(*class_samples)), "id")
        sample = scratch.table(
            sampled_docs.groupBy("id", "toxic")
            .agg(F.max("text").alias("text"))
            .drop("id")
            .distinct()
        )
        model = ToxicityModel(
            *_log_likelihood_ratios(estimate_models(sample, min_count, scratch))
        )
        scored = _with_margin(
            sample, model, "text", max_local_events, lambda margin: {"margin": margin}
        )
        margins, toxic = np.array(sorted(scored.select("margin", "toxic").collect())).T

    # Non-toxic margins cluster tightly while toxic ones have a long right tail, so compress the tails with asinh.
    centre = np.median(margins[toxic == 0])
    spread = max(np.median(np.abs(margins[toxic == 0] - centre)), 1e-3)
    features = np.column_stack(
        [np.ones_like(margins), np.arcsinh((margins - centre) / spread)]
    )
    class_weights = n_labelled / np.bincount(toxic.astype(int))
    intercept, slope = fit_logistic(
        features, toxic, (class_weights / class_weights.mean())[toxic.astype(int)]
    )
    return ToxicityModel(*model[:2], *map(float, (centre, spread, intercept, slope)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    max_local_events: int = MAX_LOCAL_EVENTS,
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``predicted`` (1 if score >= 0.5) and ``margin``.

    Texts are scored in full, regardless of length. Models with up to ``max_local_events`` n-grams are broadcast, which
    avoids a shuffle. For larger models, the less frequent n-grams are looked up with a join; the scores are the same.

    Null and empty texts are scored on the end-of-text token alone. Existing columns with the output names are
    overwritten. Rows are scored independently, so duplicate rows and empty input need no special handling.
    """

    def build_score_columns(margin: Column) -> dict[str, Column]:
        score = 1 / (
            1
            + F.exp(
                -model.intercept
                - model.slope * F.asinh((margin - model.centre) / model.spread)
            )
        )
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "margin": margin,
        }

    return _with_margin(docs, model, text_col, max_local_events, build_score_columns)


def save_model(model: ToxicityModel, path: str) -> None:
    """Save a model as a Parquet table, with its scalar parameters in a JSON sidecar file."""
    write_table(model.expressions, path)
    write_text_file(
        model.expressions.sparkSession, f"{path}/_curve.json", json.dumps(model[1:])
    )


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model written by ``save_model``."""
    return ToxicityModel(
        spark.read.parquet(path),
        *json.loads(read_text_file(spark, f"{path}/_curve.json")),
    )
