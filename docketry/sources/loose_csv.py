"""Parallel reader for standalone CSV files of any size, with per-file headers and quoted line breaks.

Spark reads a multiline CSV file in a single task. Here each task finds the record boundaries in its byte range with
vectorized operations and parses the range with Arrow. If Arrow rejects a range because of inconsistent field counts or
invalid UTF-8, parsing falls back to Spark.
"""

import codecs
import sys
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import csv, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.schema import string_columns_ddl
from docketry.sources.byte_ranges import (
    ScanState,
    RecordSyntax,
    split_into_ranges,
    map_files,
    open_at_offset,
    read_range_records,
    find_byte_positions,
)
from docketry.sources.csv_contents import find_header_positions, extract_columns
from docketry.sources.folders import list_files, exclude_hidden_files

_HEADER_BYTES = 4096


def _scan_separators(block: bytes, state: ScanState) -> tuple[np.ndarray, ScanState]:
    """Return the offsets of line breaks outside quoted fields, based on quote parity, and the next scan state.

    An even-length run of quotes has no effect. An odd-length run closes a quoted field, but opens one only at the start
    of a field. After an odd run anywhere else, as in ``5" disk``, no field is open and the count resets.
    """
    quotes = find_byte_positions(block, b'"')
    line_breaks = find_byte_positions(block, b"\r\n")
    run_starts = np.flatnonzero(np.diff(quotes, prepend=-1) > 1)
    odd_runs = quotes[run_starts][np.diff(run_starts, append=len(quotes)) % 2 == 1]
    can_open = np.append(
        state.quoted,
        np.isin(np.frombuffer(block, np.uint8)[odd_runs - 1], list(b",\r\n")),
    )
    running_count = np.cumsum(can_open)
    in_quotes = (
        running_count - np.maximum.accumulate(np.where(can_open, 0, running_count))
    ) % 2 == 1
    return line_breaks[~in_quotes[np.searchsorted(odd_runs, line_breaks)]], ScanState(
        bool(in_quotes[-1])
    )


CSV_SYNTAX = RecordSyntax(b'"', _scan_separators)


def _read_header(store: fs.FileSystem, file: dict) -> Iterator[list]:
    """Yield the header record and the byte offset after it, or nothing if the file has only a header."""
    with open_at_offset(store, file["file_path"]) as stream:
        buffer = b""
        while chunk := stream.read(max(len(buffer), _HEADER_BYTES)):
            buffer += chunk
            text = buffer.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
            line_ends, _ = _scan_separators(b"\n" + text, ScanState())
            if len(line_ends) and line_ends[0] < len(text):
                yield [
                    [text[: line_ends[0] - 1].decode(errors="replace")],
                    [len(buffer) - len(text) + int(line_ends[0])],
                ]
                return


def _parse_columns(text: bytes, positions: list[int]) -> list[pa.Array]:
    """Parse the columns at these 1-based positions from records with equal field counts. Position 0 gives nulls."""
    names = [f"f{position - 1}" if position else None for position in positions]
    column_types = dict.fromkeys(filter(None, names), pa.string())
    table = csv.read_csv(
        pa.BufferReader(b"\n" + text),
        csv.ReadOptions(
            use_threads=False, block_size=len(text) + 1, autogenerate_column_names=True
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=column_types, include_columns=list(column_types)
        ),
    )
    return [
        table[name].combine_chunks() if name else pa.nulls(len(table), pa.string())
        for name in names
    ]


def _records(text: bytes) -> pa.Array:
    """Split the text into raw records backed by one buffer, dropping line terminators and blank lines."""
    line_breaks = _scan_separators(b"\n" + text, ScanState())[0] - 1
    data = np.delete(np.frombuffer(text, np.uint8), line_breaks)
    offsets = np.unique(
        np.concatenate([[0], line_breaks - np.arange(len(line_breaks)), [len(data)]])
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _read_range(store: fs.FileSystem, span: dict) -> Iterator[list]:
    """Yield the requested columns of a byte range, or its raw records where Arrow cannot parse them."""
    for text, _ in read_range_records(store, span, CSV_SYNTAX):
        try:
            columns = _parse_columns(text, span["_places"])
            raw_records = pa.nulls(len(columns[0]), pa.binary())
        except (pa.ArrowInvalid, pa.ArrowKeyError):
            raw_records = _records(text)
            columns = [pa.nulls(len(raw_records), pa.string())] * len(span["_places"])
        yield [raw_records, *columns]


def read_csv_files(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. The result does not depend on the byte range size.

    ``headers`` maps output columns to their header names. A column is null if it is missing from a file's header, and
    '' if a record has too few fields. A byte-order mark and blank lines are skipped, invalid UTF-8 is replaced with
    U+FFFD, and an unterminated quote consumes the rest of its file.
    """
    files = exclude_hidden_files(list_files(spark, path)).select("file_path", "n_bytes")
    with_headers = map_files(
        files, path, _read_header, "header STRING, first_byte BIGINT"
    )
    with_positions = with_headers.withColumn(
        "_places", find_header_positions(F.col("header"), headers)
    ).drop("header")
    parsed_cols = [f"_parsed_{name}" for name in headers]
    record = F.col("_record")
    schema = f"_record BINARY, {string_columns_ddl(*parsed_cols)}"
    df = map_files(
        split_into_ranges(with_positions, path, CSV_SYNTAX),
        path,
        _read_range,
        schema,
        "_places",
    ).withColumns(
        {
            "_record": F.make_valid_utf8(record.cast("string")),
            "_places": F.when(record.isNotNull(), F.col("_places")),
        }
    )
    return extract_columns(df, headers).select(
        *(
            F.coalesce(parsed, name).alias(name)
            for parsed, name in zip(parsed_cols, headers)
        )
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
