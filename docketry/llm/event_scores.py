"""Count events in texts, such as words or bytes in context, and sum their log-probabilities per text.

A model's table grows with the corpus, so it stays in Spark. The most frequent events, up to a fixed limit, are
broadcast and looked up locally; the rest are joined. This also keeps hot keys from skewing the join.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.rows import sanitize_text
from docketry.llm.words import iter_text_slices, sizes_to_offsets, sum_groups
from docketry.operators.groups import lookup
from docketry.session import limit_arrow_batch_size
from docketry.sources.storage import materialize

# Maximum number of events broadcast per model, at 16 bytes each.
MAX_LOCAL_EVENTS = 1_000_000

# Partial counts a task buffers before merging them. The buffer is flushed if it is still over half full afterwards.
_MAX_PENDING_EVENTS = 2_000_000

# Yields the texts' 64-bit event keys in order, in chunks, each with the offsets of all texts within that chunk.
EventExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


class EventModel(NamedTuple):
    """A model that scores a text as the sum of its events' log10 probabilities.

    ``seen`` is a materialized table of ``key``, ``count`` and ``log_p``. ``unseen`` adds ``log_p`` to a DataFrame of
    distinct keys that are not in ``seen``.
    """

    events: EventExtractor
    seen: DataFrame
    unseen: Callable[[DataFrame], DataFrame]


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def count_events(
    docs: DataFrame, extractor: EventExtractor, text_col: str = "text"
) -> DataFrame:
    """Return a materialized table of each event ``key`` and its total ``count``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for texts in iter_text_slices(batch[0] for batch in batches):
            for keys, _ in extractor(texts):
                pending.append(np.unique(keys, return_counts=True))
                if (
                    sum(len(unique_keys) for unique_keys, _ in pending)
                    > _MAX_PENDING_EVENTS
                ):
                    pending = [_merge_counts(pending)]
                    if 2 * len(pending[0][0]) > _MAX_PENDING_EVENTS:
                        yield pa.record_batch(list(pending.pop()), ["key", "count"])
        if pending:
            yield pa.record_batch(list(_merge_counts(pending)), ["key", "count"])

    partial_counts = docs.select(sanitize_text(text_col).alias("text")).mapInArrow(
        count_partition, "key BIGINT, count BIGINT"
    )
    return materialize(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))


def _get_min_local_count(seen: DataFrame, max_events: int) -> int:
    """Return a power-of-two count threshold that at most ``max_events`` events meet."""
    histogram = (
        seen.groupBy(F.length(F.bin("count")).alias("bits"))
        .agg(F.count("*").alias("n_events"))
        .collect()
    )
    total = 0
    for bits, n_events in sorted(histogram, reverse=True):
        if (total := total + n_events) > max_events:
            return 1 << bits
    return 1


def _score_frequent(
    extractor: EventExtractor, index: pd.Index, log_probs: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's event count, the total log-probability of its indexed events, and the keys of the rest."""
    n_events, log_p, n_rare, rare_keys = 0, 0.0, 0, []
    for keys, offsets in extractor(texts):
        positions = index.get_indexer(keys)
        n_events += np.diff(offsets)
        log_p += sum_groups(log_probs[positions], offsets, np.float64)
        missing = np.flatnonzero(positions < 0)
        n_rare += np.diff(np.searchsorted(missing, offsets))
        rare_keys.append(keys[missing])
    rare_per_text = pa.ListArray.from_arrays(
        sizes_to_offsets(n_rare), np.concatenate(rare_keys)
    )
    return pa.StructArray.from_arrays(
        [n_events, log_p, rare_per_text], ["n_events", "log_p", "rare"]
    )


def _build_local_scorer(
    spark: SparkSession, models: dict[str, EventModel], min_counts: dict[str, int]
) -> Callable:
    """Build a UDF that scores a text's frequent events under each model and lists its rare event keys.

    All models share one UDF; otherwise Spark would start a Python process per model and send the texts to each.
    """
    names, tables = list(models), []
    for name, model in models.items():
        frequent = (
            model.seen.where(F.col("count") >= min_counts[name])
            .select("key", "log_p")
            .toArrow()
        )
        tables.append(
            (frequent["key"].to_numpy(), np.append(frequent["log_p"].to_numpy(), 0.0))
        )
    bc_tables = spark.sparkContext.broadcast(tables)
    extractors = [model.events for model in models.values()]

    @F.arrow_udf(
        ", ".join(
            f"`{name}` STRUCT<n_events: BIGINT, log_p: DOUBLE, rare: ARRAY<BIGINT>>"
            for name in names
        )
    )
    def score_frequent(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_models = [
            (extractor, pd.Index(keys), log_probs)
            for extractor, (keys, log_probs) in zip(extractors, bc_tables.value)
        ]
        for texts in iter_text_slices(batches):
            yield pa.StructArray.from_arrays(
                [_score_frequent(*model, texts) for model in local_models], names
            )

    return score_frequent


def _score_rare(
    rows: DataFrame, name: str, model: EventModel, min_local_count: int
) -> DataFrame:
    """For each row with rare events, return their total log-probability and how many were unseen in training."""
    rare = rows.select("row_no", F.explode(F.col(name)["rare"]).alias("key"))
    seen = model.seen.where(F.col("count") < min_local_count).select("key", "log_p")
    unseen = model.unseen(rare.select("key").distinct().join(seen, "key", "left_anti"))
    log_probs = seen.withColumn("unseen", F.lit(False)).unionByName(
        unseen.withColumn("unseen", F.lit(True))
    )
    totals = F.struct(
        F.sum("log_p").alias("log_p"), F.count_if("unseen").alias("n_unseen")
    )
    return (
        lookup(rare, log_probs, ["key"], "inner", sized_by=rare)
        .groupBy("row_no")
        .agg(totals.alias(f"{name}_rare"))
    )


def score_texts(
    docs: DataFrame,
    models: dict[str, EventModel],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_local_events: int = MAX_LOCAL_EVENTS,
) -> DataFrame:
    """Score each full text under every named model in a single pass, without shuffling the texts.

    Returns one row per input row: the id and, for each model, a struct of ``n_events``, ``n_seen`` (events seen in
    training) and ``log10_p``. The result does not depend on ``max_local_events``. Null text is scored as an empty
    string. Ids are passed through, so they may be null or duplicated. Empty input returns no rows. Other columns are
    not read.
    """
    min_counts = {
        name: _get_min_local_count(model.seen, max_local_events)
        for name, model in models.items()
    }
    local_scores = _build_local_scorer(docs.sparkSession, models, min_counts)(
        sanitize_text(text_col)
    )
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select(id_col, F.inline(F.array(local_scores)))
    rows = materialize(scored.withColumn("row_no", F.monotonically_increasing_id()))

    joined = rows.withColumns(
        {name: F.col(name).withField("rare", F.lit(0)) for name in models}
    )
    for name, model in models.items():
        joined = joined.join(
            _score_rare(rows, name, model, min_counts[name]), "row_no", "left"
        )

    def combine_scores(name: str):
        frequent = F.col(name)
        rare = F.col(f"{name}_rare")
        return F.struct(
            frequent["n_events"].alias("n_events"),
            (frequent["n_events"] - F.coalesce(rare["n_unseen"], F.lit(0))).alias(
                "n_seen"
            ),
            (frequent["log_p"] + F.coalesce(rare["log_p"], F.lit(0.0))).alias(
                "log10_p"
            ),
        ).alias(name)

    return joined.select(id_col, *map(combine_scores, models))
