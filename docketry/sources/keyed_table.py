"""A Parquet table with upserts and lookups by key, for clusters without a table format that supports MERGE."""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.errors import MissingInputError
from docketry.operators.groups import last_per_key
from docketry.session import limit, get_shuffle_partitions
from docketry.sources import storage

VERSION = "_version"
REMOVED = "_removed"
STORED = "_stored"

# Rewrite the snapshot only once the deltas reach this fraction of its size in bytes.
_COMPACTION_THRESHOLD = 0.25

# Also rewrite it if its buckets exceed the target size by this factor.
_OVERSIZE_FACTOR = 8

_BUCKET_ID_PATTERN = r"_([0-9]+)\."


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a full snapshot plus a delta folder for each later upsert.

    The snapshot is bucketed and sorted by key. Reads therefore shuffle only the deltas, never the snapshot, and
    looking up a few keys opens only a few files.

    An upsert writes only its own rows and becomes visible once its folder is committed, so an interrupted write leaves
    the table unchanged. After ``max_changes`` upserts the deltas are compacted into one folder, or into a new snapshot
    once they are large enough. Superseded folders are no longer read and may be expired. Keys must not be null.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None
    max_changes: int = 32

    def exists(self) -> bool:
        """Return whether the path holds a keyed table. Unlike ``version``, this avoids listing a non-Parquet folder."""
        return (
            storage.file_format(self.spark, self.path) in ("parquet", "")
            and self.version() is not None
        )

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        folders = self._current_folders()
        return _parse_version(folders[-1]) if folders else None

    def read(self, with_version: bool = False) -> DataFrame:
        """Return the current rows. ``with_version`` adds the version that wrote each row."""
        df = self._current_rows(self._current_folders())
        return df if with_version else df.drop(VERSION)

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in a materialized DataFrame, which may contain duplicate keys.

        Only the buckets for these keys are scanned. Within those buckets and the deltas, a predicate on the first key
        column is pushed down to Parquet.
        """
        folders = self._current_folders()
        if not folders:
            return self.read()
        n_buckets, schema = self._layout(folders[0])
        keys_df = lookup_df.select(
            *(F.col(key).cast(schema[key].dataType) for key in self.keys)
        ).dropna()
        first_key = F.col(self.keys[0])
        first_key_type = schema[self.keys[0]].dataType
        bucket_ids, n_distinct, *bounds = keys_df.agg(
            F.array_join(
                F.collect_set(F.pmod(F.hash(*self.keys), F.lit(n_buckets))), ","
            ),
            F.approx_count_distinct(first_key),
            *(agg_fn(first_key).cast("string") for agg_fn in (F.min, F.max)),
        ).first()
        key_predicate = first_key.between(
            *(F.lit(bound).cast(first_key_type) for bound in bounds)
        )
        if n_distinct <= limit(self.spark, "spark.docketry.maxInlineTerms"):
            values = keys_df.select(first_key.cast("string")).distinct().collect()
            key_predicate = first_key.isin(
                *(F.lit(value).cast(first_key_type) for (value,) in values)
            )
        bucket_expr = (
            f"int(regexp_extract(_metadata.file_name, r'{_BUCKET_ID_PATTERN}'))"
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.where(key_predicate).join(
                keys_df.distinct(), list(self.keys), "left_semi"
            )

        return self._current_rows(
            folders, F.expr(f"{bucket_expr} IN ({bucket_ids or -1})"), filter_by_keys
        ).drop(VERSION)

    def with_stored(self, df: DataFrame, scratch: storage.Scratch) -> DataFrame:
        """Add a ``STORED`` struct with the table's existing row for each key, or null. Input keys must be unique."""
        if self.version() is None:
            return df.withColumn(STORED, F.lit(None).cast(self.read().schema))
        df = scratch.table(df)
        return df.join(
            self.find(df).select(*self.keys, F.struct("*").alias(STORED)),
            list(self.keys),
            "left",
        )

    def plus(self, increments: DataFrame) -> DataFrame:
        """Return the sums of the stored and new values for each key in ``increments``, ready to upsert."""
        stored = (
            self.read().select(increments.columns).withColumn("_touched", F.lit(False))
        )
        combined = stored.unionByName(increments.withColumn("_touched", F.lit(True)))
        sums = (
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        )
        totals = combined.groupBy(*self.keys).agg(
            *sums, F.bool_or("_touched").alias("_touched")
        )
        return totals.where("_touched").drop("_touched")

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Insert or replace rows by key and return the version number. Input keys must be unique.

        Rows whose ``REMOVED`` column is true are tombstones that delete their key. Repeating a committed ``version``
        is a no-op, so replaying a micro-batch is idempotent.
        """
        latest_version = self.version()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif latest_version is not None and version <= latest_version:
            return version
        is_removed = F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
        schema = df.drop(REMOVED).schema if self.schema is None else self.schema
        columns = (F.col(field.name).cast(field.dataType) for field in schema)
        versioned = df.select(
            *columns,
            F.lit(version).cast("long").alias(VERSION),
            is_removed.alias(REMOVED),
        )
        if latest_version is None:
            self._write_full(versioned, version, n_bytes=0)
        else:
            storage.write_table(versioned, self._folder(version, "changes"))
        self._compact_if_due(version)
        return version

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:012d}-{kind}"

    def _current_folders(self) -> list[str]:
        """Return the folders of the latest snapshot, its latest compacted delta, and all later deltas."""
        names = storage.list_committed_folders(
            self.spark, self.path, "[0-9]*-{changes,full-*,merged}"
        )
        snapshot_idx, merged_idx = (
            max((i for i, name in enumerate(names) if kind in name), default=0)
            for kind in ("full", "merged")
        )
        return (
            names[snapshot_idx : snapshot_idx + 1]
            + names[max(merged_idx, snapshot_idx + 1) :]
        )

    def _layout(self, snapshot_dir: str) -> tuple[int, StructType]:
        """Return a snapshot's bucket count and the schema shared by all data files."""
        schema_json = json.loads(
            storage.read_text_file(self.spark, f"{self.path}/_schema.json")
        )
        return int(snapshot_dir.rpartition("-")[2]), StructType.fromJson(schema_json)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name for use during planning, since Spark reads bucketing only from its catalog.

        The table is external, so dropping it on exit keeps the files, which do not depend on a metastore.
        """
        table_name = f"docketry_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _scan_full(self, snapshot_dir: str) -> DataFrame:
        (n_buckets, schema), keys_sql = self._layout(snapshot_dir), ", ".join(
            f"`{key}`" for key in self.keys
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {n_buckets} BUCKETS LOCATION :folder",
                args={
                    "folder": storage.qualify_path(
                        self.spark, f"{self.path}/{snapshot_dir}"
                    )
                },
            )
            return self.spark.table(table_name)

    def _current_rows(
        self,
        folders: list[str],
        bucket_filter: Column | str = "true",
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not folders and self.schema is None:
            raise MissingInputError(f"Nothing has been written to {self.path}.")
        if not folders:
            return (
                self.spark.read.schema(
                    StructType(list(self.schema)).add(VERSION, "long")
                )
                .parquet()
                .limit(0)
            )
        snapshot = self._scan_full(folders[0])
        delta_dirs = folders[1:]
        keys = list(self.keys)
        df = key_filter(snapshot.where(bucket_filter))
        if delta_dirs:
            deltas = self.spark.read.schema(snapshot.schema).parquet(
                *(f"{self.path}/{name}" for name in delta_dirs)
            )
            latest = (
                last_per_key(key_filter(deltas), keys, [VERSION])
                if len(delta_dirs) > 1
                else key_filter(deltas)
            )
            # Compaction keeps the deltas to a fraction of each bucket, so their keys fit in a per-task hash table.
            df = df.join(
                deltas.select(keys).hint("shuffle_hash"), keys, "left_anti"
            ).unionByName(latest)
        return df.select(snapshot.columns).where(~F.col(REMOVED)).drop(REMOVED)

    def _buckets_for(self, n_bytes: int) -> int:
        required_buckets = math.ceil(
            n_bytes / limit(self.spark, "spark.docketry.bucketBytes")
        )
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(
            max(required_buckets, get_shuffle_partitions(self.spark)), max_buckets
        )

    def _write_full(self, df: DataFrame, version: int, n_bytes: int) -> None:
        n_buckets = self._buckets_for(n_bytes)
        folder = storage.qualify_path(
            self.spark, self._folder(version, f"full-{n_buckets:06d}")
        )
        if not self._current_folders():
            # Persist the schema, since an empty table has no data file to infer it from.
            storage.write_text_file(
                self.spark, f"{self.path}/_schema.json", df.schema.toNullable().json()
            )
        writer = storage.overwrite_writer(df.repartition(n_buckets, *self.keys), folder)
        with self._catalog_name() as table_name:
            writer.bucketBy(n_buckets, *self.keys).sortBy(*self.keys).saveAsTable(
                table_name, "parquet", path=folder
            )

    def _compact_if_due(self, version: int) -> None:
        snapshot_dir, *delta_dirs = folders = self._current_folders()
        snapshot_bytes, *delta_bytes = (
            storage.size_in_bytes(self.spark, f"{self.path}/{name}") for name in folders
        )
        n_buckets, schema = self._layout(snapshot_dir)
        too_many_deltas = len(folders) > self.max_changes
        bucket_bytes = limit(self.spark, "spark.docketry.bucketBytes")
        deltas_too_large = sum(delta_bytes) >= max(
            _COMPACTION_THRESHOLD * snapshot_bytes,
            0 if too_many_deltas else bucket_bytes,
        )
        if deltas_too_large or self._buckets_for(
            snapshot_bytes // _OVERSIZE_FACTOR
        ) > max(n_buckets, get_shuffle_partitions(self.spark)):
            df = self.read(with_version=True).withColumn(REMOVED, F.lit(False))
            self._write_full(df, version, snapshot_bytes + sum(delta_bytes))
        elif too_many_deltas:
            deltas = self.spark.read.schema(schema).parquet(
                *(f"{self.path}/{name}" for name in delta_dirs)
            )
            storage.write_table(
                last_per_key(deltas, self.keys, [VERSION]),
                self._folder(version, "merged"),
            )
