"""Split a table into contiguous shards of nearly equal byte size, using only built-in Spark functions.

Sort keys and sizes are range-partitioned, and the sizes are summed per partition. A row's global offset is the total of
the preceding partitions plus a running sum within its own, and shard boundaries are placed at equally spaced offsets.
Each task sorts only its own range, regardless of the number of shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from docketry.errors import InvalidConfigError
from docketry.llm.rows import columns_except
from docketry.llm.tables import workspace
from docketry.sources.storage import Scratch, materialize, overwrite_writer

# Bytes per record in addition to its text, such as an id and a length.
RECORD_OVERHEAD = 16

_ADDED_COLUMNS = "size", "offset", "shard", "slot"


def record_bytes(text_col: str = "text") -> Column:
    """Return a document's record size: the UTF-8 byte length of its text (0 for null) plus ``RECORD_OVERHEAD``."""
    return F.coalesce(F.octet_length(text_col).cast("long"), F.lit(0)) + RECORD_OVERHEAD


def _with_prefix_sums(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the number of bytes (``offset``) and rows (``index``) preceding each entry, and the ``total`` bytes."""
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    ranges = scratch.table(
        entries.repartitionByRange("place", "row_no").withColumn(
            "part", F.spark_partition_id()
        )
    )
    n_bytes = F.sum("size")
    n_rows = F.count("*")
    cumulative_window = Window.orderBy("part")
    partition_offsets = ranges.groupBy("part").agg(
        (F.sum(n_bytes).over(cumulative_window) - n_bytes).alias("bytes_before"),
        (F.sum(n_rows).over(cumulative_window) - n_rows).alias("rows_before"),
        F.sum(n_bytes).over(Window.partitionBy()).alias("total"),
    )
    local_window = (
        Window.partitionBy("part")
        .orderBy("place", "row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The offsets are small enough to broadcast: one row per partition.
    return ranges.join(F.broadcast(partition_offsets), "part").withColumns(
        {
            "offset": F.col("bytes_before")
            + F.sum("size").over(local_window)
            - F.col("size"),
            "index": F.col("rows_before") + F.row_number().over(local_window) - 1,
        }
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``size`` and zero-based byte ``offset``, ``shard`` and ``slot``, and materialize the result.

    Shards are contiguous in ascending ``order``; pass a hash to randomize the rows or to keep identical texts adjacent.
    A row is assigned to the shard containing its midpoint, so a shard deviates from its target size by at most the size
    of the largest row. Shards can be empty only if a row exceeds that target. ``size`` defaults to ``record_bytes()``;
    null sizes and sizes below 1 count as 1.

    Null keys sort first. Ties are broken by a hash of the row's values and may span shards, so a skewed key is
    distributed like any other. Duplicate rows each get a slot. Texts of any length are only measured. Existing columns
    with the four output names are replaced, and empty input produces no rows.
    """
    if n_shards < 1:
        raise InvalidConfigError("There must be at least one shard.")
    size = F.greatest((record_bytes() if size is None else size).cast("long"), F.lit(1))
    atomic_cols = [
        F.col("row")[field.name]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sort_key = F.struct(
        *(F.struct(key).alias(f"key_{number}") for number, key in enumerate(order))
    )
    with workspace(df.sparkSession) as scratch:
        sized = df.select(
            F.struct("*").alias("row"), size.alias("size"), sort_key.alias("place")
        )
        tie_breakers = {
            "place": F.col("place").withField(
                "values", F.xxhash64("size", *atomic_cols)
            ),
            "row_no": F.monotonically_increasing_id(),
        }
        numbered = scratch.table(sized.withColumns(tie_breakers))

        # Use decimals because the offset times the shard count overflows 64 bits on large tables.
        twice_midpoint = 2 * F.col("offset").cast("decimal(20, 0)") + F.col("size")
        shard = (
            F.call_function("div", twice_midpoint * n_shards, 2 * F.col("total"))
            .cast("int")
            .alias("shard")
        )
        assigned = scratch.table(
            _with_prefix_sums(numbered.drop("row"), scratch).select(
                "row_no", "offset", "index", shard
            )
        )
        shard_starts = assigned.groupBy("shard").agg(
            F.min("index").alias("first_index")
        )
        slots = assigned.join(F.broadcast(shard_starts), "shard").withColumn(
            "slot", F.col("index") - F.col("first_index")
        )
        passthrough_cols = (
            F.col("row")[name].alias(name)
            for name in columns_except(df, _ADDED_COLUMNS)
        )
        return materialize(
            numbered.join(slots, "row_no").select(*passthrough_cols, *_ADDED_COLUMNS)
        )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to ``shard=<number>`` directories and return per-shard statistics.

    A large shard is written by several tasks, into files whose names sort in slot order.
    """
    sorted_rows = sharded.repartitionByRange("offset").sortWithinPartitions(
        "shard", "slot"
    )
    overwrite_writer(sorted_rows, path).partitionBy("shard").options(
        partitionOverwriteMode="static"
    ).parquet(path)
    return sharded.groupBy("shard").agg(
        F.min("offset").alias("offset"),
        F.count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
    )
