"""Read and write the collection's Parquet tables, using their declared schemas on read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.schema import TABLE_SCHEMAS
from docketry.sources.storage import require_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the named table's schema. Missing columns are read as null."""
    require_path(spark, path, f"table {name}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_table(spark, table_path(data_dir, name), name)


def append_run(df: DataFrame, path: str, time_column: str, run_time: datetime) -> None:
    """Append one run's rows to a history table, with the run timestamp in ``time_column``."""
    run_timestamp = F.lit(run_time.isoformat()).cast("timestamp_ntz")
    df.withColumn(time_column, run_timestamp).write.mode("append").parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions so that expensive per-row work uses all cores.

    Large tables already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
