"""Append-only tables, partitioned by batch ID or by day."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.sources.storage import (
    exists,
    list_committed_folders,
    is_committed,
    write_table,
)

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table that stores each batch exactly once, in the partition ``batch=<batch_id>``."""

    spark: SparkSession
    path: str
    schema: StructType

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            int(name.partition("=")[2])
            for name in list_committed_folders(
                self.spark, self.path, f"{BATCH_COLUMN}=*"
            )
        )

    def version(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(self.numbers(), default=None)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        path = f"{self.path}/{BATCH_COLUMN}={batch_id}"
        if not is_committed(self.spark, path):
            write_table(df.select(self.schema.names), path)
        return self.spark.read.schema(self.schema).parquet(path)

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, with their IDs in ``BATCH_COLUMN``, without listing other partitions."""
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add(BATCH_COLUMN, "long")
        )
        paths = [f"{self.path}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.batches(self.numbers()).drop(BATCH_COLUMN)


@dataclass(frozen=True)
class DayPartitionedLog:
    """An append-only Parquet table, partitioned by the date of the ``time`` column and deduplicated on read."""

    spark: SparkSession
    path: str
    schema: StructType
    time: str

    def append(self, df: DataFrame) -> None:
        """Append rows. Replaying a batch is safe because ``read`` removes duplicates."""
        dated_df = df.repartitionByRange(self.time, F.hash(*df.columns)).withColumn(
            "day", F.to_date(self.time)
        )
        dated_df.write.mode("append").partitionBy("day").parquet(self.path)

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the distinct rows for the given days, without listing other partitions."""
        paths = [
            path for day in days if exists(self.spark, path := f"{self.path}/day={day}")
        ]
        return self.spark.read.schema(self.schema).parquet(*paths).distinct()
