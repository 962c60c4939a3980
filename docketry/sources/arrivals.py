"""File sources for the Structured Streaming jobs."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schema import TABLE_SCHEMAS
from docketry.sources.storage import require_path


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the named table's schema."""
    require_path(spark, path, f"table {table_name}")
    # By default Spark ignores late-arriving files that are more than a week older than the latest file.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent_dir, slash, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(parent_dir + slash + "{" + basename.replace(",", r"\,") + "}")
