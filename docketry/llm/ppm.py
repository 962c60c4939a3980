"""Byte-level prediction by partial matching (PPM), pretrained on a corpus, and a word-unigram baseline for comparison.

Both models split a text into words, lowercase A-Z and append an end-of-text marker. Score texts with
``event_scores.score_texts``; a score divided by -log10(2) is the text's code length in bits.

The trie of byte contexts is stored as a table. Each node is packed into one integer: a leading 1 bit, then its bytes,
oldest first. Shifting out the last byte gives the node's context, and masking off the first gives the same symbol in
the next shorter context.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.event_scores import EventModel, count_events
from docketry.llm.tables import workspace
from docketry.llm.words import (
    SLICE_BYTES,
    sliding_uint64,
    concat_with_delimiters,
    hash_words,
    join_words,
    split_words,
)
from docketry.operators.groups import lookup
from docketry.sources.storage import materialize

# This byte never occurs in UTF-8. It pads the context at the start of a text and serves as the end-of-text marker.
BOUNDARY = b"\xff"

# A context, its symbol and the leading 1 must fit into 64 bits.
MAX_ORDER = 6

_N_SYMBOLS, _END_WORD = 256, 0


def _extract_byte_events(
    order: int, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the trie node of every byte and end marker, using the preceding ``order`` bytes as its context."""
    data, offsets = concat_with_delimiters(
        join_words(split_words(pc.ascii_lower(texts))), BOUNDARY * order, BOUNDARY
    )
    windows = sliding_uint64(data, ">")
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    offsets = offsets - order * np.arange(len(offsets))
    n_emitted = 0
    bits = 8 * (order + 1)
    for start in range(0, len(data), 2 * SLICE_BYTES):
        chunk = slice(start, start + 2 * SLICE_BYTES)
        nodes = (windows[chunk] >> (64 - bits) | 1 << bits)[within_text[chunk]]
        yield nodes.view(np.int64), np.clip(offsets - n_emitted, 0, len(nodes))
        n_emitted += len(nodes)


def _last_bytes(node: Column, length: int) -> Column:
    return node.bitwiseAND((1 << 8 * length) - 1) + (1 << 8 * length)


def _suffixes(order: int) -> Column:
    """Explode ``key`` into one row per context length, with its ``node`` and the next ``shorter`` node, if any."""
    nodes = [_last_bytes(F.col("key"), length) for length in range(1, order + 2)]
    pairs = zip(nodes, [F.lit(None).cast("bigint"), *nodes])
    return F.inline(
        F.array(
            *(
                F.struct(node.alias("node"), shorter.alias("shorter"))
                for node, shorter in pairs
            )
        )
    )


def train_ppm(docs: DataFrame, order: int = 4, text_col: str = "text") -> EventModel:
    """Train a PPM model by counting every byte of every text in its contexts of up to ``order`` bytes.

    A context seen n times with d distinct symbols assigns probability (c - 1/2) / n to a symbol seen c times, and
    escapes to the next shorter context with probability d / 2n (Howard's method D). After an escape, symbols that the
    longer context would have predicted are excluded. Escaping from the empty context gives a uniform distribution over
    the remaining bytes; without training data, the whole model is uniform. Null text is treated as empty, and
    duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise InvalidConfigError(f"The order must lie between 0 and {MAX_ORDER}.")
    extract_events = partial(_extract_byte_events, order)
    context = F.shiftright("node", 8).alias("context")
    with workspace(docs.sparkSession):
        event_counts = count_events(docs, extract_events, text_col)
        counts = (
            event_counts.select("count", _suffixes(order))
            .groupBy("node", "shorter")
            .agg(F.sum("count").alias("count"))
        )
        total = F.sum("count").over(Window.partitionBy(context))
        symbols = materialize(
            counts.withColumns(
                {"p": (F.col("count") - 0.5) / total, "escape": 0.5 / total}
            )
        )

        # Any symbol seen in a longer context was also seen in the shorter one, so exclusion only rescales the latter.
        lower_order = symbols.select(
            F.col("node").alias("shorter"), F.col("p").alias("p_shorter")
        )
        excluded_mass = F.sum(F.coalesce("p_shorter", F.lit(1 / _N_SYMBOLS)))
        log_escape = F.log10(F.sum("escape") / (1 - excluded_mass)).alias("log_escape")
        escapes = materialize(
            symbols.join(lower_order, "shorter", "left")
            .groupBy(context)
            .agg(log_escape)
        )

    def score_with_backoff(keys: DataFrame) -> DataFrame:
        candidates = keys.select("key", _suffixes(order)).select("key", "node", context)
        candidates = lookup(
            lookup(candidates, symbols.select("node", "p"), ["node"]),
            escapes,
            ["context"],
        )
        longest_match_p = F.max_by("p", F.when(F.col("p").isNotNull(), F.col("node")))
        log_escape_sum = F.sum(F.when(F.col("p").isNull(), F.col("log_escape")))
        log_p = F.log10(
            F.coalesce(longest_match_p, F.lit(1 / _N_SYMBOLS))
        ) + F.coalesce(log_escape_sum, F.lit(0.0))
        return candidates.groupBy("key").agg(log_p.alias("log_p"))

    full_order_symbols = symbols.where(F.col("node") >= 1 << 8 * (order + 1))
    seen = full_order_symbols.select(
        F.col("node").alias("key"), "count", F.log10("p").alias("log_p")
    )
    return EventModel(extract_events, seen, score_with_backoff)


def _extract_word_events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = split_words(pc.ascii_lower(texts))
    keys = np.insert(hash_words(words), words.offsets[1:], _END_WORD)
    yield keys.view(np.int64), words.offsets + np.arange(len(words.offsets))


def train_unigrams(docs: DataFrame, text_col: str = "text") -> tuple[EventModel, int]:
    """Train a unigram model with add-one smoothing, and return it with the number of training tokens.

    Tokens are end markers and words, which are identified by 64-bit hashes. Texts are never truncated, a null or empty
    text contributes only its end marker, and duplicate rows are counted each time. If the input is empty, every token
    is unseen. Other columns are not read.
    """
    with workspace(docs.sparkSession):
        counts = count_events(docs, _extract_word_events, text_col)
    n_tokens, n_distinct = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    total = n_tokens + n_distinct + 1
    seen = counts.withColumn("log_p", F.log10((F.col("count") + 1) / total))
    unseen_log_p = F.lit(math.log10(1 / total))
    return (
        EventModel(
            _extract_word_events,
            seen,
            lambda keys: keys.withColumn("log_p", unseen_log_p),
        ),
        n_tokens,
    )
