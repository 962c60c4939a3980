"""Incremental digests of texts that are stored in chunks because they are too large for a single row."""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.session import limit_arrow_batch_size

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def with_running_digest(
    chunks: DataFrame, keys: Sequence[str], order_col: str, separator: str
) -> DataFrame:
    """Replace the ``piece`` column with a running ``sha256`` of each group's non-null chunks, joined by ``separator``.

    SHA-256 cannot be computed by merging partial digests. Chunks prepared in parallel are therefore streamed through
    one hasher per group, without holding the full text in memory.
    """
    passthrough_cols = [name for name in chunks.columns if name != "piece"]
    separator_bytes = separator.encode()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            digests = []
            for *key, chunk in zip(
                *(batch[name].to_pylist() for name in (*keys, "piece"))
            ):
                if key != current_key:
                    current_key = key
                    hasher = hashlib.sha256()
                    prefix = b""
                if chunk is not None:
                    hasher.update(prefix + chunk)
                    prefix = separator_bytes
                digests.append(hasher.hexdigest())
            yield batch.select(passthrough_cols).append_column(
                "sha256", pa.array(digests, pa.string())
            )

    limit_arrow_batch_size(chunks.sparkSession)
    partitioned = chunks.withColumn("piece", F.col("piece").cast("binary")).repartition(
        *keys
    )
    schema = chunks.select(*passthrough_cols, F.lit("").alias("sha256")).schema
    return partitioned.sortWithinPartitions(*keys, order_col).mapInArrow(
        hash_partition, schema
    )
