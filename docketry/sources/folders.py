"""Ingest standalone files. Files are listed and opened on the executors, and only their metadata is shuffled.

Spark's built-in file source lists a directory on the driver, and skips empty files and names starting with ``_`` or
``.``, any of which may be pages. Files are therefore accessed through PyArrow, which supports local and mounted
filesystems, HDFS, S3, GCS and Azure.
"""

import itertools
import math
import os
import sys
import zlib
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.session import limit, get_shuffle_partitions
from docketry.sources.storage import Scratch, to_absolute_uri, write_with_metrics

_LISTING_SCHEMA = "source_file STRING, file_path STRING, n_bytes BIGINT, modified_micros BIGINT, share INT, n_shares INT"
_NAMES_PER_BATCH, _FILES_PER_BATCH = 5000, 50

# Every shard scans all names in its directory. Scanning a name is about 100 times cheaper than a stat call.
_MAX_SHARDS = 100


class _ListingEntry(NamedTuple):
    """A file or, if ``n_shares`` is set, a directory shard to list: names where ``crc32 % n_shares == share``."""

    name: str
    path: str
    n_bytes: int | None = None
    modified_micros: int | None = None
    share: int = 0
    n_shares: int | None = None


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and a path within it."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _entry(name: str, info: fs.FileInfo) -> _ListingEntry:
    if info.is_file:
        return _ListingEntry(name, info.path, info.size, info.mtime_ns // 1000)
    return _ListingEntry(name, info.path, n_shares=1)


def _as_utf8(name: str) -> str:
    return os.fsencode(name).decode(errors="backslashreplace")


def _list_local_folder(
    folder: _ListingEntry, max_names: int
) -> Iterator[_ListingEntry]:
    """Yield the entries in a directory shard, or yield new shards if the directory is too large for one task."""
    if folder.n_shares == 1:
        with os.scandir(folder.path) as children:
            n_shards = min(math.ceil(sum(1 for _ in children) / max_names), _MAX_SHARDS)
        if n_shards > 1:
            yield from (
                folder._replace(share=shard, n_shares=n_shards)
                for shard in range(n_shards)
            )
            return
    with os.scandir(folder.path) as children:
        for child in children:
            if zlib.crc32(os.fsencode(child.name)) % folder.n_shares != folder.share:
                continue
            name, path = f"{folder.name}/{_as_utf8(child.name)}".lstrip("/"), _as_utf8(
                child.path
            )
            # A file may be deleted between the listing and the stat call.
            with suppress(FileNotFoundError):
                if child.is_dir(follow_symlinks=False):
                    yield _ListingEntry(name, path, n_shares=1)
                elif child.is_file():
                    yield _ListingEntry(
                        name,
                        path,
                        child.stat().st_size,
                        child.stat().st_mtime_ns // 1000,
                    )


def _list_entries(
    filesystem: fs.FileSystem, folder: _ListingEntry, max_names: int
) -> Iterator[_ListingEntry]:
    info = filesystem.get_file_info(folder.path)
    if info.is_file:
        yield _entry(folder.name or info.base_name, info)
    elif info.type == fs.FileType.Directory and isinstance(
        filesystem, fs.LocalFileSystem
    ):
        yield from _list_local_folder(folder, max_names)
    elif info.type == fs.FileType.Directory:
        # Remote listings already include sizes and modification times, so sharding is unnecessary.
        for child in filesystem.get_file_info(fs.FileSelector(folder.path)):
            yield _entry(f"{folder.name}/{child.base_name}".lstrip("/"), child)


def list_files(
    spark: SparkSession,
    path: str,
    recursive: bool = False,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return a materialized listing of the file or directory at ``path``, with ``source_file`` (the relative path),
    ``file_path``, ``n_bytes`` and ``modified_at``. No file is opened.

    The tree is traversed breadth-first, with each level's directories distributed across tasks. Large local or mounted
    directories are sharded across tasks, which stream the names instead of holding them in memory. Directory symlinks
    are not followed. Non-UTF-8 names are listed with invalid bytes escaped, and those files are treated as unreadable.
    """
    uri = to_absolute_uri(spark, path)
    max_names = limit(spark, "spark.docketry.maxNamesPerTask")
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        folders = (
            _ListingEntry(name, folder_path or root, share=shard, n_shares=n_shards)
            for name, folder_path, shard, n_shards in rows
        )
        entries = (
            entry
            for folder in folders
            for entry in _list_entries(filesystem, folder, max_names)
        )
        filtered_entries = (
            entry
            for entry in entries
            if recursive or not (entry.n_shares and entry.name)
        )
        while chunk := list(itertools.islice(filtered_entries, _NAMES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), arrow_schema)

    scratch = scratch or Scratch(spark)
    levels = []
    n_pending = 1
    pending = spark.sql(
        "SELECT '' AS source_file, '' AS file_path, 0 AS share, 1 AS n_shares"
    )
    while n_pending:
        partitioned = (
            pending.repartition(min(n_pending, get_shuffle_partitions(spark)))
            if n_pending > 1
            else pending
        )
        level, metrics = write_with_metrics(
            partitioned.mapInArrow(list_folders, schema),
            scratch.path(),
            n=F.count("n_shares"),
        )
        pending = level.where(F.isnotnull("n_shares")).select(pending.columns)
        n_pending = metrics["n"]
        levels.append(level.where(F.isnull("n_shares")))
    modified_at = (
        F.timestamp_micros("modified_micros").cast("timestamp_ntz").alias("modified_at")
    )
    return reduce(DataFrame.union, levels).select(
        "source_file", "file_path", "n_bytes", modified_at
    )


def exclude_hidden_files(files: DataFrame) -> DataFrame:
    """Filter out markers, checksums and uncommitted output: paths with a component starting with ``_`` or ``.``."""
    return files.where(~F.col("source_file").rlike("(^|/)[_.]"))


def repartition_files(files: DataFrame) -> DataFrame:
    """Distribute files evenly across tasks. Listings are small, so Spark would otherwise coalesce their partitions."""
    return files.repartition(get_shuffle_partitions(files.sparkSession))


def with_content(files: DataFrame, path: str) -> DataFrame:
    """Add each file's ``content``, or null if unreadable. Files are opened only if the query uses the column."""
    uri = to_absolute_uri(files.sparkSession, path)

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, _ = resolve_filesystem(uri)

        def read_content(file_path: str) -> bytes | None:
            try:
                with filesystem.open_input_stream(file_path, compression=None) as file:
                    return file.read()
            except OSError:
                return None

        for paths in batches:
            for start in range(0, len(paths), _FILES_PER_BATCH):
                yield pa.array(
                    map(
                        read_content,
                        paths[start : start + _FILES_PER_BATCH].to_pylist(),
                    ),
                    pa.binary(),
                )

    return repartition_files(files).withColumn("content", read_files("file_path"))


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
