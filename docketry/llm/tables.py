"""Path-based bucketed tables and scratch space for multi-pass operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docketry.session import limit_arrow_batch_size
from docketry.sources.storage import Scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables for a ``with`` block, during which shuffle files are deleted once each pass is written."""
    limit_arrow_batch_size(spark)
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


@dataclass(frozen=True)
class BucketedTable:
    """Parquet files bucketed and sorted by a key column, so joining or grouping on that key avoids a shuffle.

    Spark reads bucketing metadata only from its catalog. The files are registered as an external table for the duration
    of each call, so they need no metastore and outlive the session.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    n_buckets: int

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        table_name = f"docketry_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.n_buckets} BUCKETS LOCATION :path",
            args={"path": self.path},
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns to the schema by position. Each task writes one file per bucket in its data."""
        with self._in_catalog() as table_name:
            df.write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return the rows written so far."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)
