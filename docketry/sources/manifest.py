"""The file manifest of a page folder, exposed as a table, a change feed and a streaming source."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from docketry.operators.groups import last_per_key
from docketry.sources.batch_log import BATCH_COLUMN, BatchLog
from docketry.sources.folders import resolve_filesystem
from docketry.sources.keyed_table import KeyedTable
from docketry.sources.storage import SUCCESS_MARKER, to_absolute_uri

_MANIFEST_SCHEMA = "source_file STRING, file_path STRING, n_bytes BIGINT, modified_at TIMESTAMP_NTZ, digest STRING, removed BOOLEAN"
_METADATA_COLUMNS = "file_path", "n_bytes", "modified_at", "digest"


@dataclass(frozen=True)
class Manifest:
    """A versioned listing of a folder's files. Versions start at 0 and store only the rows that changed.

    A version becomes visible once it is committed. A consumer that tracks its last processed version gets exactly the
    later changes, without scanning its own output. Metadata that a listing does not provide is null.

    Every ``max_versions`` versions, the log is also compacted into a keyed table. Reading the current files therefore
    needs only that table and a few recent versions, however long the history is.
    """

    spark: SparkSession
    path: str
    max_versions: int = 32

    @property
    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.path, StructType.fromDDL(_MANIFEST_SCHEMA))

    @property
    def _folded(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/_folded", ["source_file"], self._log.schema
        )

    def version(self) -> int | None:
        """Return the latest version number, or None if there is none."""
        return self._log.version()

    def changes(self, after: int | None = None) -> DataFrame:
        """Return the latest row for each file changed after the given version, including ``removed`` files."""
        if after is None and (compacted_version := self._folded.version()) is not None:
            recent = self.changes(compacted_version)
            return (
                self._folded.read()
                .join(recent, "source_file", "left_anti")
                .unionByName(recent)
            )
        versions = [
            version
            for version in self._log.numbers()
            if after is None or version > after
        ]
        df = self._log.batches(versions)
        return (
            last_per_key(df, ["source_file"], [BATCH_COLUMN])
            if len(versions) > 1
            else df
        ).drop(BATCH_COLUMN)

    def files(self) -> DataFrame:
        """Return the files as of the latest version."""
        return self.changes().where(~F.col("removed")).drop("removed")

    def record(self, files: DataFrame) -> int:
        """Append a version with the files that were added, removed or have changed metadata; return its number."""
        entries = self._as_rows(files)
        if self.version() is not None:
            existing = self.files().select(
                "source_file", F.struct(*_METADATA_COLUMNS).alias("known")
            )
            joined = entries.join(existing, "source_file", "full").fillna(
                True, ["removed"]
            )
            entries = joined.where(
                F.col("removed")
                | ~F.struct(*_METADATA_COLUMNS).eqNullSafe(F.col("known"))
            )
        return self._append(entries)

    def add_new(self, files: DataFrame) -> None:
        """Append a version with the files in a materialized listing that were never recorded, if there are any."""
        new_entries = self._as_rows(files).join(
            self.changes(), "source_file", "left_anti"
        )
        if not new_entries.isEmpty():
            self._append(new_entries)

    def follow(self) -> DataFrame:
        """Return the rows of all versions as a stream that uses the version number as its offset."""
        self.spark.dataSource.register(_ManifestSource)
        return self.spark.readStream.load(
            format=_ManifestSource.name(), uri=to_absolute_uri(self.spark, self.path)
        )

    def _as_rows(self, files: DataFrame) -> DataFrame:
        schema = self._log.schema
        missing = {
            name: F.lit(None).cast(schema[name].dataType)
            for name in _METADATA_COLUMNS
            if name not in files.columns
        }
        return files.withColumns(missing).select(
            "source_file", *_METADATA_COLUMNS, F.lit(False).alias("removed")
        )

    def _append(self, entries: DataFrame) -> int:
        version = len(self._log.numbers())
        self._log.append(entries, version)
        compacted_version = self._folded.version()
        if (
            version - (-1 if compacted_version is None else compacted_version)
            >= self.max_versions
        ):
            self._folded.upsert(self.changes(compacted_version), version)
        return version


class _ManifestReader(DataSourceStreamReader):
    """Stream reader for new versions. The driver only checks success markers and lists part files; tasks read them."""

    def __init__(self, uri: str):
        self.uri, self.latest = uri, -1

    def initialOffset(self) -> dict:
        return {"version": -1}

    def latestOffset(self) -> dict:
        file_system, root = resolve_filesystem(self.uri)
        while file_system.get_file_info(
            f"{root}/{BATCH_COLUMN}={self.latest + 1}/{SUCCESS_MARKER}"
        ).is_file:
            self.latest += 1
        return {"version": self.latest}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        file_system, root = resolve_filesystem(self.uri)
        folders = (
            f"{root}/{BATCH_COLUMN}={version + 1}"
            for version in range(start["version"], end["version"])
        )
        files = (
            file
            for folder in folders
            for file in file_system.get_file_info(fs.FileSelector(folder))
        )
        return [
            InputPartition(file.path)
            for file in files
            if file.base_name.startswith("part-")
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            with resolve_filesystem(self.uri)[0].open_input_file(
                partition.value
            ) as file:
                yield from parquet.ParquetFile(file).iter_batches()


class _ManifestSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "docketry_manifest"

    def schema(self) -> str:
        return _MANIFEST_SCHEMA

    def streamReader(self, schema: StructType) -> _ManifestReader:
        return _ManifestReader(self.options["uri"])


# Pickle the data source by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
