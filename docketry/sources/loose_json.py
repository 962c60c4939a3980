"""Reader for standalone JSON files that each contain one array of any size.

A large array is never loaded as a single value. Tasks split their byte ranges at top-level commas into smaller arrays
(chunks), which Spark then parses. The file is well-formed if and only if every chunk is well-formed and non-empty.
"""

import sys
from collections.abc import Iterator

import numpy as np
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.functions.json_arrays import parse_json_array, is_json
from docketry.functions.text import first_matching_rule
from docketry.session import limit
from docketry.sources.byte_ranges import (
    ScanState,
    RecordSyntax,
    split_into_ranges,
    is_compressed,
    map_files,
    open_at_offset,
    read_range_records,
    find_byte_positions,
)
from docketry.sources.folders import with_content
from docketry.sources.storage import materialize

_WHITESPACE = b" \t\r\n"
_EMPTY_CONTAINER_PATTERN = r"\A\s*+[\[{]\s*+[\]}]\s*+\z"
_CHUNKS_SCHEMA = "content BINARY, n_before BIGINT, n_values BIGINT, is_whole BOOLEAN"
_CHUNK_BYTES = 1 << 15

# Placeholder content for each validation status, ordered worst to best. A file takes the status of its worst chunk.
_PLACEHOLDERS = _MALFORMED, _NO_ARRAY, _ARRAY = "", "{}", "[]"


def _scan_separators(block: bytes, state: ScanState) -> tuple[np.ndarray, ScanState]:
    """Return the offsets of commas outside strings at nesting depth 1, and the next scan state."""
    block = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    quotes = find_byte_positions(block, b'"')
    offsets = find_byte_positions(block, b"[{,}]")
    offsets = offsets[(np.searchsorted(quotes, offsets) + state.quoted) % 2 == 0]
    tokens = np.frombuffer(block, np.uint8)[offsets]
    depth_deltas = np.isin(tokens, list(b"[{")).astype(np.int64) - np.isin(
        tokens, list(b"}]")
    )
    next_state = ScanState(
        (len(quotes) + state.quoted) % 2 == 1, state.depth + int(depth_deltas.sum())
    )
    return (
        offsets[(depth_deltas == 0) & (state.depth + np.cumsum(depth_deltas) == 1)],
        next_state,
    )


JSON_SYNTAX = RecordSyntax(b"\\", _scan_separators)


def _detect_brackets(store: fs.FileSystem, file_path: str) -> tuple[bytes, bytes]:
    """Return the file's top-level bracket pair. Objects are chunked like arrays, but only for validation."""
    with open_at_offset(store, file_path) as file:
        blocks = (block.lstrip(_WHITESPACE) for block in iter(file.read1, b""))
        return (
            (b"{", b"}")
            if next(filter(None, blocks), b"").startswith(b"{")
            else (b"[", b"]")
        )


def _read_range_chunks(store: fs.FileSystem, span: dict) -> Iterator[list]:
    """Yield a byte range's values in chunks, adding any missing brackets and a running count of values."""
    (opening, closing), n_before, is_first = (
        _detect_brackets(store, span["file_path"]),
        0,
        span["start"] == 0,
    )
    for text, is_last in read_range_records(store, span, JSON_SYNTAX):
        commas = (
            _scan_separators(b"\n" + text, ScanState(depth=int(not is_first)))[0] - 1
        )
        split_indices = np.flatnonzero(np.diff(commas // _CHUNK_BYTES, prepend=0))
        bounds, value_offsets = [-1, *commas[split_indices], len(text)], np.array(
            [0, *split_indices + 1, len(commas) + 1]
        )
        chunks = [
            opening + text[start + 1 : stop] + closing
            for start, stop in zip(bounds, bounds[1:])
        ]
        if is_first:
            chunks[0] = chunks[0][1:]
        if is_last:
            chunks[-1] = chunks[-1][:-1]
        is_whole_file = is_first and is_last and len(chunks) == 1
        yield [
            chunks,
            n_before + value_offsets[:-1],
            np.diff(value_offsets),
            [is_whole_file] * len(chunks),
        ]
        n_before = n_before + value_offsets[-1]
        is_first = False


def _read_in_chunks(files: DataFrame, path: str) -> DataFrame:
    """Validate chunks and count values in one pass, then read the valid arrays in another. No content is shuffled."""
    range_keys = ["file_path", "start"]
    content = F.col("content").cast("string")
    ranges = materialize(
        split_into_ranges(
            files.withColumn("first_byte", F.lit(0).cast("long")), path, JSON_SYNTAX
        )
    )
    rules = [
        (~F.col("is_whole") & content.rlike(_EMPTY_CONTAINER_PATTERN), _MALFORMED),
        (parse_json_array(content).isNotNull(), _ARRAY),
        (is_json(content), _NO_ARRAY),
    ]
    status_rank = F.array_position(
        F.lit(list(_PLACEHOLDERS)), first_matching_rule(rules, _MALFORMED)
    ).cast("int")
    chunks = map_files(ranges, path, _read_range_chunks, _CHUNKS_SCHEMA, *range_keys)
    range_stats = chunks.groupBy(range_keys).agg(
        F.sum("n_values").alias("n_in_range"), F.min(status_rank).alias("grade")
    )

    file_window = Window.partitionBy("file_path")
    n_preceding = F.sum("n_in_range").over(file_window.orderBy("start")) - F.col(
        "n_in_range"
    )
    status = F.element_at(F.lit(list(_PLACEHOLDERS)), F.min("grade").over(file_window))
    validated = materialize(
        ranges.join(range_stats, range_keys).withColumns(
            {"n_earlier": n_preceding, "kind": status}
        )
    )

    is_array = F.col("kind") == _ARRAY
    first_index = (F.col("n_earlier") + F.col("n_before") + 1).cast("int")
    arrays = map_files(
        validated.where(is_array),
        path,
        _read_range_chunks,
        _CHUNKS_SCHEMA,
        *files.columns,
        "n_earlier"
    )
    placeholders = validated.where(~is_array & (F.col("start") == 0)).select(
        *files.columns, "kind", F.lit(1)
    )
    return arrays.select(
        *files.columns, content, first_index.alias("first_index")
    ).union(placeholders)


def read_json_arrays(files: DataFrame, path: str) -> DataFrame:
    """Add a ``content`` column with the text of each listed file, or null if the file is unreadable.

    An array file that is compressed or larger than one byte range is split across rows. Each row holds a smaller array
    whose first element is at position ``first_index`` in the file. Any other compressed or large file produces a single
    row: ``{}`` if it is valid JSON, and '' if it is malformed or truncated at any point.
    """
    fits_in_range = F.col("n_bytes") <= limit(
        files.sparkSession, "spark.docketry.rangeBytes"
    )
    is_small = fits_in_range & ~is_compressed(F.col("file_path"))
    small_contents = with_content(files.where(is_small), path).select(
        *files.columns, F.col("content").cast("string"), F.lit(1).alias("first_index")
    )
    large_files = files.where(~is_small)
    return (
        small_contents
        if large_files.isEmpty()
        else small_contents.union(_read_in_chunks(large_files, path))
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
