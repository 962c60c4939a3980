"""Substring deduplication by iteratively doubling the window size.

A word window can only be a duplicate if both of its halves are. Short windows are therefore compared first, and only
duplicates are extended to twice their length, until no candidates remain or the target length is reached.

Texts are written once, in fixed-size blocks, and are never shuffled. At each level, every block hash-partitions the
fingerprints of its distinct candidate windows across shards, and the shards return those that also occur in another
block. A window is thus sent to its shard once per block, regardless of its frequency. The number of shards equals the
number of blocks, so task size and hash collision probability stay constant as the corpus grows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.rows import sanitize_text
from docketry.llm.tables import BucketedTable, workspace
from docketry.llm.words import (
    TokenizedTexts,
    hash_windows,
    hash_words,
    iter_text_slices,
    join_words,
    sizes_to_offsets,
    split_words,
    sum_groups,
    window_start_mask,
)
from docketry.session import get_shuffle_partitions
from docketry.sources.storage import materialize, scratch_path

# Bytes of text per block. A task needs about 20x this much memory.
BLOCK_BYTES = 8 << 20

# Almost all shorter windows are duplicates, so comparing them would not prune any candidates.
_MIN_WINDOW = 5

_ROW_OVERHEAD_BYTES = 32
_REQUEST_SCHEMA = (
    "shard INT, block BIGINT, fingerprints BINARY, ids BINARY, ties BINARY"
)
_RESPONSE_SCHEMA = "block BIGINT, width INT, fingerprints BINARY"


class Level(NamedTuple):
    """Window length and fingerprint dtype for one pass. A narrow dtype suffices if a later level verifies the matches.

    An ``ordered`` level flags only occurrences after the first; other levels flag every occurrence of a duplicate.
    """

    width: int
    dtype: type
    ordered: bool = False


def _duplicated(values: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Return a mask of duplicate values. First occurrences are included only if ``first_too`` is set."""
    return (
        pd.Series(values, copy=False)
        .duplicated(False if first_too else "first")
        .to_numpy(copy=True)
    )


class _Block:
    """The sorted documents of one block and their word hashes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("tie", "ascending")])
        hashes, sizes = zip(
            *((hash_words(words), np.diff(words.offsets)) for words in self.words())
        )
        self.hashes = np.concatenate(hashes)
        self.offsets = sizes_to_offsets(np.concatenate(sizes))

    def words(self) -> Iterator[TokenizedTexts]:
        return map(split_words, iter_text_slices(self.rows["text"].chunks))

    def marked(self, level: Level, answers: pa.Table) -> np.ndarray:
        """Return a mask of words that start a duplicate window, found within the block or reported by the shards."""
        remote_matches = _unpack(
            answers.filter(pc.equal(answers["width"], level.width))["fingerprints"],
            level.dtype,
        )
        mask = window_start_mask(self.offsets, level.width)
        windows = np.concatenate(
            [
                remote_matches,
                hash_windows(self.hashes, level.width)[mask].astype(level.dtype),
            ]
        )
        mask[mask] = _duplicated(windows, first_too=not level.ordered)[
            len(remote_matches) :
        ]
        return mask


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _build_requests(
    level: Level,
    previous: Level | None,
    n_shards: int,
    block: _Block,
    answers: pa.Table,
) -> pa.Table:
    """Group a block's distinct candidate windows by shard. Ordered levels also include each window's first document."""
    candidates = window_start_mask(block.offsets, level.width)
    if previous:
        duplicate_halves = block.marked(previous, answers)
        candidates &= duplicate_halves & np.roll(
            duplicate_halves, previous.width - level.width
        )
    fingerprints = hash_windows(block.hashes, level.width)
    starts = np.flatnonzero(candidates)
    starts = starts[~_duplicated(fingerprints[starts])]

    shards = (
        hash_windows(block.hashes, level.width, seed=1)[starts] % n_shards
    ).astype(np.min_scalar_type(n_shards))
    starts = starts[np.argsort(shards, kind="stable")]
    sizes = np.bincount(shards)
    shard_ids = np.flatnonzero(sizes).astype(np.int32)
    offsets = sizes_to_offsets(sizes[shard_ids])
    ids = ties = pa.nulls(len(shard_ids), pa.binary())
    if level.ordered:
        doc_indices = np.searchsorted(block.offsets, starts, side="right") - 1
        ids = _pack(
            block.rows["id"].fill_null(np.iinfo(np.int64).max).to_numpy()[doc_indices],
            offsets,
        )
        ties = _pack(block.rows["tie"].to_numpy()[doc_indices], offsets)
    block_ids = pa.repeat(block.rows["block"][0], len(shard_ids))
    packed = _pack(fingerprints[starts].astype(level.dtype), offsets)
    return pa.table(
        {
            "shard": shard_ids,
            "block": block_ids,
            "fingerprints": packed,
            "ids": ids,
            "ties": ties,
        }
    )


def _build_responses(level: Level, requests: pa.Table) -> pa.Table:
    """Return each request's windows that also occur in another block (at an earlier position, for ordered levels)."""
    requests = requests.sort_by("block")
    fingerprints = _unpack(requests["fingerprints"], level.dtype)
    is_duplicate = _duplicated(fingerprints, first_too=True)
    if level.ordered:
        indices = np.flatnonzero(is_duplicate)
        ids = _unpack(requests["ids"], np.int64)[indices]
        ties = _unpack(requests["ties"], np.int32)[indices]
        indices = indices[np.lexsort([ties, ids])]
        is_duplicate[indices] = _duplicated(fingerprints[indices])
    request_offsets = sizes_to_offsets(
        pc.binary_length(requests["fingerprints"]).to_numpy() // fingerprints.itemsize
    )
    packed = _pack(
        fingerprints[is_duplicate],
        sizes_to_offsets(sum_groups(is_duplicate, request_offsets)),
    )
    width = np.full(len(requests), level.width, np.int32)
    return pa.table(
        {"block": requests["block"], "width": width, "fingerprints": packed}
    )


def _write_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Split each partition into blocks as it is read, and write them to a table bucketed by block."""

    @F.arrow_udf("bigint")
    def assign_block_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bytes_read = 0
        for sizes in batches:
            offsets = bytes_read + sizes_to_offsets(
                sizes.to_numpy() + _ROW_OVERHEAD_BYTES
            )
            bytes_read = offsets[-1]
            yield pa.array(offsets[:-1] // block_bytes)

    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    block_index = assign_block_indices.asNondeterministic()(F.octet_length("text"))
    block_id = F.shiftleft(F.spark_partition_id().cast("bigint"), 32) + block_index
    schema = "block BIGINT, id BIGINT, tie INT, text STRING"
    table = BucketedTable(
        spark,
        scratch_path(spark, "blocks"),
        schema,
        "block",
        get_shuffle_partitions(spark),
    )
    table.append(texts.select(block_id, "id", F.hash("text"), "text"))
    return table.read()


def _map_blocks(
    blocks: DataFrame, answers: list[DataFrame], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(block, block_responses)`` to every block. Only the responses are shuffled."""
    responses = reduce(
        DataFrame.union,
        answers,
        blocks.sparkSession.createDataFrame([], _RESPONSE_SCHEMA).limit(0),
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, block_responses: func(_Block(rows), block_responses), schema
    )


def _query_shards(requests: DataFrame, level: Level) -> DataFrame:
    def process_shard(shard_requests: pa.Table) -> pa.Table:
        return _build_responses(level, shard_requests)

    return requests.groupBy("shard").applyInArrow(process_shard, _RESPONSE_SCHEMA)


def _run_levels(blocks: DataFrame, levels: Iterable[Level]) -> dict[Level, DataFrame]:
    """Return the shard responses for each level, stopping when no candidates remain."""
    n_shards = blocks.select("block").distinct().count()
    responses = {}
    previous = None
    with workspace(blocks.sparkSession):
        for level in levels:
            build_requests = partial(_build_requests, level, previous, n_shards)
            requests = _map_blocks(
                blocks,
                [responses[previous]] if previous else [],
                build_requests,
                _REQUEST_SCHEMA,
            )
            level_responses = materialize(_query_shards(requests, level))
            if level_responses.select("block").isEmpty():
                break
            responses[level], previous = level_responses, level
    return responses


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by integer document
    id, then by position in the document. Duplicates are detected on the original input, before any removal. Doubling
    stops at ``window``, since windows of that size cover any longer duplicate. The hash collision probability is about
    1e-13 per window.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by
    single spaces). Null texts have no words, and texts shorter than a window keep all of theirs. Null ids sort last,
    and ties on id are broken by text hash; among duplicate rows, one is treated as the first occurrence. Empty input
    returns no rows. Other columns are not read. Texts are never split or truncated; a block grows to fit a long text.
    """
    if window < 1:
        raise InvalidConfigError("A window needs at least one word.")
    levels = [final_level := Level(window, np.uint64, ordered=True)]
    while (half_width := (levels[0].width + 1) // 2) >= _MIN_WINDOW:
        levels.insert(0, Level(half_width, np.uint32))

    def deduplicate_block(block: _Block, answers: pa.Table) -> pa.Table:
        coverage = np.cumsum(block.marked(final_level, answers))
        coverage[window:] -= coverage[:-window].copy()
        kept_texts, offset = [], 0
        for words in block.words():
            kept_texts.append(
                join_words(words, coverage[offset : offset + len(words.starts)] == 0)
            )
            offset += len(words.starts)
        counts = {
            "n_words": np.diff(block.offsets),
            "n_removed": sum_groups(coverage > 0, block.offsets),
        }
        return pa.table(
            {
                "id": block.rows["id"],
                **counts,
                "kept_text": pa.chunked_array(kept_texts),
            }
        )

    blocks = _write_blocks(docs, id_col, text_col, block_bytes)
    final_responses = [
        responses
        for level, responses in _run_levels(blocks, levels).items()
        if level.ordered
    ]
    schema = "id BIGINT, n_words BIGINT, n_removed BIGINT, kept_text STRING"
    return _map_blocks(
        blocks, final_responses, deduplicate_block, schema
    ).withColumnRenamed("id", id_col)


def repeat_lengths(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Estimate the length of each document's longest duplicate substring, to help choose a window size.

    Doubling continues until no candidates remain. Returns the id and ``repeat_length``: the largest window size
    (5, 10, 20, 40, ...) at which the document has a duplicate, or 0. Edge cases are handled as in ``remove_repeats``.
    """
    blocks = _write_blocks(docs, id_col, text_col, block_bytes)
    responses = _run_levels(
        blocks,
        (Level(_MIN_WINDOW << doublings, np.uint64) for doublings in itertools.count()),
    )
    levels = list(responses)

    def compute_lengths(block: _Block, block_responses: pa.Table) -> pa.Table:
        max_lengths = np.zeros(len(block.rows), np.int64)
        for level in levels:
            max_lengths[
                sum_groups(block.marked(level, block_responses), block.offsets) > 0
            ] = level.width
        return pa.table({"id": block.rows["id"], "repeat_length": max_lengths})

    lengths = _map_blocks(
        blocks,
        list(responses.values()),
        compute_lengths,
        "id BIGINT, repeat_length BIGINT",
    )
    return lengths.withColumnRenamed("id", id_col)
