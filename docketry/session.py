"""Spark session configuration for the CLI, and library-specific tuning settings."""

from pyspark.sql import SparkSession

# Size thresholds at which operators switch execution strategy. They never affect results.
LIMITS = {
    # Maximum rows per key in a single task; larger groups are range-partitioned or salted.
    "spark.docketry.maxGroupRows": 100_000,
    # Maximum dictionary entries to inline in the query plan.
    "spark.docketry.maxInlineTerms": 200,
    # Maximum dictionary characters to broadcast (an automaton of about 50 MB); larger dictionaries use a join.
    "spark.docketry.maxBroadcastChars": 1_000_000,
    # Maximum files per directory for a single task to stat; larger directories are sharded across tasks.
    "spark.docketry.maxNamesPerTask": 20_000,
    # Size of each byte range read from a standalone CSV or JSON file.
    "spark.docketry.rangeBytes": 8 << 20,
    # Target bucket size for keyed tables, in bytes.
    "spark.docketry.bucketBytes": 128 << 20,
    # Number of decisions per search index file.
    "spark.docketry.textsPerShelf": 32_768,
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``LIMITS`` setting, falling back to its default."""
    return int(spark.conf.get(name, str(LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 3 MB, unless the session already sets a size.

    Spark's default 64 MB batches are copied several times in both the JVM and Python, outside Spark-managed memory.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "3m")


def session_builder(app_name: str = "docketry") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, memory and parallelism are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Above 2000 partitions Spark reports only average block sizes, which would hide skewed keys from AQE.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        # The JVM does not JIT-compile larger methods, which whole-stage codegen produces for wide projections.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Streaming and iterative jobs rerun the same plans; the default cache is too small for their generated code.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
