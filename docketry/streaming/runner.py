"""Run streaming queries with idempotent writes, so replaying a micro-batch after a restart is safe.

Rows may arrive days late and must still be processed, so no stream has a watermark. A stream is either stateless and
looks up each micro-batch's keys in its target table, or stores one aggregated row per key off-heap in RocksDB.
"""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docketry.errors import OutputConflictError
from docketry.sources.batch_log import BatchLog
from docketry.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its result table."""

    query: StreamingQuery
    table: KeyedTable | BatchLog

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read its result table."""
        self.query.awaitTermination()
        return self.table.read()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults for a starting query to copy, without overriding user settings."""
    with _START_LOCK:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    tables: Sequence[KeyedTable | BatchLog],
    output: str,
    interval: str | None,
) -> RunningStream:
    """Start or resume a streaming query that is checkpointed in the output folder.

    ``write_batch`` writes to every table using the batch ID as the version; the last table is the stream's result.
    ``interval`` is the trigger interval, such as "5 minutes". Without it, the query processes available data and stops.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        committed_versions = [table.version() for table in tables]
        if any(
            version is not None and version > batch_id for version in committed_versions
        ):
            raise OutputConflictError(
                f"The tables in {output} are ahead of the saved progress. Use a new output folder."
            )
        if batch_id in committed_versions:
            # Tables skip already committed batches, but Spark only commits state once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
        if any(version != batch_id for version in committed_versions):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/progress"
    )
    with _apply_state_settings(stream_df.sparkSession):
        return RunningStream(
            writer.trigger(**trigger).foreachBatch(write_batch_idempotently).start(),
            tables[-1],
        )


def run_periodically(
    spark: SparkSession, query: StreamingQuery, poll: Callable[[], None], interval: str
) -> None:
    """Poll for input in a background thread while the query is active. Failures are retried at the next interval."""
    interval_seconds = (
        spark.sql(f"SELECT INTERVAL '{interval}'").first()[0].total_seconds()
    )

    def poll_while_active() -> None:
        time.sleep(interval_seconds)
        while query.isActive:
            try:
                poll()
            except Exception:
                log.exception(
                    "Looking for new input failed; trying again in %s", interval
                )
            time.sleep(interval_seconds)

    threading.Thread(
        target=inheritable_thread_target(spark)(poll_while_active), daemon=True
    ).start()


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key and add ``is_new``, which is true in the micro-batch where the key first appears."""
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(*keys)
    return grouped.agg(
        *aggregates, (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once. Unlike ``dropDuplicates``, this combines duplicates before the shuffle."""
    return (
        aggregate_with_new_flag(stream_df, stream_df.columns)
        .where("is_new")
        .drop("is_new")
    )
