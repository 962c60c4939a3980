"""Parallel reads of a single file whose record boundaries depend on earlier quotes and brackets.

A task that starts in the middle of a file cannot know whether it is inside a quoted value. The first pass therefore
scans each byte range under both assumptions and records the resulting end states. A prefix scan over those states
gives each range's actual start state, which the second pass uses to find the records in that range.
"""

import io
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.session import limit
from docketry.sources.folders import resolve_filesystem, repartition_files
from docketry.sources.storage import to_absolute_uri

# Compressed files are not splittable here: a single task streams each one from the start.
_COMPRESSED_EXTENSIONS = ".gz", ".bz2", ".lz4", ".zst"

# Chunk size for reading past the end of a range to complete its last record.
_READ_CHUNK_BYTES = 1 << 16

_END_STATES_SCHEMA = "quoted_from_plain BOOLEAN, rise_from_plain BIGINT, quoted_from_quoted BOOLEAN, rise_from_quoted BIGINT"


class ScanState(NamedTuple):
    """Scanner state: whether the current position is inside a quoted value, and the bracket nesting depth."""

    quoted: bool = False
    depth: int = 0


class RecordSyntax(NamedTuple):
    """Rules for finding record boundaries in a file format.

    ``scan`` takes a block, whose first byte overlaps the previous block, and its start state. It returns the separator
    positions and the end state. Blocks are never split immediately after a ``glue`` byte.
    """

    glue: bytes
    scan: Callable[[bytes, ScanState], tuple[np.ndarray, ScanState]]


def find_byte_positions(block: bytes, targets: bytes) -> np.ndarray:
    """Return the positions of all target bytes in a block, skipping its first byte."""
    data = np.frombuffer(block, np.uint8)[1:]
    return np.flatnonzero(np.logical_or.reduce([data == byte for byte in targets])) + 1


def is_compressed(file_path: Column) -> Column:
    """Check whether a file path has a compression extension."""
    return F.regexp_extract(file_path, r"\.\w+\z", 0).isin(*_COMPRESSED_EXTENSIONS)


def open_at_offset(
    filesystem: fs.FileSystem, file_path: str, offset: int = 0
) -> io.BufferedReader:
    """Open a file for reading at the given byte offset, decompressing it if needed."""
    if file_path.endswith(_COMPRESSED_EXTENSIONS):
        file = io.BufferedReader(
            filesystem.open_input_stream(file_path), _READ_CHUNK_BYTES
        )
        file.read(offset)
    else:
        file = io.BufferedReader(
            filesystem.open_input_file(file_path), _READ_CHUNK_BYTES
        )
        file.seek(offset)
    return file


def map_files(
    df: DataFrame,
    path: str,
    read_fn: Callable[[fs.FileSystem, dict], Iterable[Sequence]],
    added_schema: str,
    *keep_columns: str,
) -> DataFrame:
    """Call ``read_fn`` on each row, which refers to a file under ``path``. It yields column batches matching
    ``added_schema``, which are combined with the input row's ``keep_columns`` (all columns by default).
    """
    uri = to_absolute_uri(df.sparkSession, path)
    input_columns = list(keep_columns or df.columns)
    schema = StructType(
        [
            *df.select(input_columns).schema.toNullable(),
            *StructType.fromDDL(added_schema),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(uri)
        for batch in batches:
            for row_index, row in enumerate(batch.to_pylist()):
                for columns in read_fn(filesystem, row):
                    repeated = batch.select(input_columns).take(
                        np.full(len(columns[0]), row_index)
                    )
                    yield pa.record_batch([*repeated.columns, *columns], arrow_schema)

    return repartition_files(df).mapInArrow(read_ranges, schema)


def _iter_blocks(
    filesystem: fs.FileSystem, byte_range: dict, no_split_byte: bytes, chunk_size: int
) -> Iterator[bytes]:
    """Yield the range as one block, then the rest of the file in chunks, never splitting after ``no_split_byte``."""
    position = byte_range["start"]
    with open_at_offset(
        filesystem, byte_range["file_path"], max(position - 1, 0)
    ) as file:
        prev_byte = file.read(1) if position else b"\n"
        while prev_byte == no_split_byte:
            prev_byte, position = file.read(1), position + 1
        for stop in itertools.count(byte_range["stop"], chunk_size):
            block = bytearray((prev_byte or b"\n") + file.read(max(stop - position, 0)))
            while block.endswith(no_split_byte) and (byte := file.read(1)):
                block += byte
            yield block
            if not file.peek(1):
                return
            prev_byte, position = block[-1:], position + len(block) - 1


def split_into_ranges(files: DataFrame, path: str, syntax: RecordSyntax) -> DataFrame:
    """Split each file from ``first_byte`` on, returning one row per byte range with the scan state at its ``start``.

    The prefix scan is a window over one row per range, so a single task can handle even a terabyte-sized file.
    """
    range_size = limit(files.sparkSession, "spark.docketry.rangeBytes")
    start = F.col("start")
    last_byte = F.greatest(
        F.when(~is_compressed(F.col("file_path")), F.col("n_bytes") - 1), "first_byte"
    )
    ranges = files.withColumn(
        "start", F.explode(F.sequence("first_byte", last_byte, F.lit(range_size)))
    ).withColumns(
        {"stop": start + range_size, "is_last": start + range_size > last_byte}
    )

    def scan_end_states(filesystem: fs.FileSystem, byte_range: dict) -> Iterator[list]:
        # The last range's end state is never used, so single-range files are not opened in this pass.
        with closing(
            _iter_blocks(filesystem, byte_range, syntax.glue, range_size)
        ) as blocks:
            block = b"\n" if byte_range["is_last"] else next(blocks)
        yield [
            [value]
            for quoted in (False, True)
            for value in syntax.scan(block, ScanState(quoted))[1]
        ]

    # Each range preserves the quote state, flips it, or resets it to a fixed value. The start state therefore depends
    # only on the most recent reset and the parity of the flips since then.
    preceding = (
        Window.partitionBy("file_path")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_plain = F.col("quoted_from_plain")
    from_quoted = F.col("quoted_from_quoted")
    reset_state = F.when(
        from_plain == from_quoted, from_plain.cast("long") - F.col("n_flips")
    )
    depth_delta = F.when(F.col("quoted"), F.col("rise_from_quoted")).otherwise(
        F.col("rise_from_plain")
    )
    return (
        map_files(ranges, path, scan_end_states, _END_STATES_SCHEMA)
        .withColumn("n_flips", F.count_if(from_plain & ~from_quoted).over(preceding))
        .withColumn(
            "quoted",
            (F.zeroifnull(F.last(reset_state, True).over(preceding)) + F.col("n_flips"))
            % 2
            == 1,
        )
        .withColumn("depth", F.zeroifnull(F.sum(depth_delta).over(preceding)))
        .select(*ranges.columns, *ScanState._fields)
    )


def read_range_records(
    filesystem: fs.FileSystem, byte_range: dict, syntax: RecordSyntax
) -> Iterator[tuple[bytes, bool]]:
    """Yield the complete records for a range from ``split_into_ranges``, along with an end-of-file flag.

    A range owns each record that follows one of its separators; a file's first range also owns the first record.
    Records are yielded as a single chunk unless the file is compressed. Separators between chunks are dropped.
    """
    range_size = byte_range["stop"] - byte_range["start"]
    is_first = byte_range["start"] == byte_range["first_byte"]
    with closing(
        _iter_blocks(
            filesystem,
            byte_range,
            syntax.glue,
            range_size if byte_range["is_last"] else min(range_size, _READ_CHUNK_BYTES),
        )
    ) as blocks:
        block = next(blocks)
        separators, state = syntax.scan(
            block, ScanState(byte_range["quoted"], byte_range["depth"])
        )
        if not (is_first or len(separators)):
            return
        buffer = block[1 if is_first else separators[0] + 1 :]
        for block in blocks:
            separators, state = syntax.scan(block, state)
            if not len(separators):
                buffer += block[1:]
                continue
            yield buffer + block[1 : separators[0]], False
            if not byte_range["is_last"]:
                return
            buffer = block[separators[0] + 1 :]
        yield buffer, True


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
