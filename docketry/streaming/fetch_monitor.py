"""Streaming jobs that monitor the fetch client's recorded responses for failures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.operators.groups import first_per_key, lookup
from docketry.plans import fetching
from docketry.sources.batch_log import DayPartitionedLog
from docketry.sources.keyed_table import REMOVED, KeyedTable
from docketry.sources.storage import Scratch
from docketry.streaming.runner import RunningStream, deduplicate_stream, start

HOURLY_HEALTH_SCHEMA = "hour_start TIMESTAMP_NTZ, n_tries BIGINT, n_good BIGINT, n_short BIGINT, n_no_page BIGINT"
BURSTS_SCHEMA = "list_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, n_failures BIGINT, n_urls BIGINT"


def track_fetch_health(
    fetch_responses: DataFrame, output: str, *, interval: str | None = None
) -> RunningStream:
    """Maintain hourly counts of valid, too-short and missing pages over deduplicated responses."""
    verdicts = {
        "n_good": fetching.GOOD,
        "n_short": fetching.TOO_SHORT,
        "n_no_page": fetching.NO_PAGE,
    }
    table = KeyedTable(
        fetch_responses.sparkSession,
        f"{output}/table",
        ["hour_start"],
        StructType.fromDDL(HOURLY_HEALTH_SCHEMA),
    )
    # Avoid date_trunc: it converts through the session time zone, where some local hours may not exist (DST gaps).
    hour_start = F.to_date("tried_at").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("tried_at")
    )
    classified_df = fetch_responses.select(
        "response_id",
        hour_start.alias("hour_start"),
        fetching.classify_response(F.length("html")).alias("verdict"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            F.count_if(F.col("verdict") == verdict).alias(name)
            for name, verdict in verdicts.items()
        )
        table.upsert(
            table.plus(
                batch_df.groupBy("hour_start").agg(
                    F.count("*").alias("n_tries"), *counts
                )
            ),
            batch_id,
        )

    return start(
        deduplicate_stream(classified_df), write_batch, [table], output, interval
    )


def _compute_burst_changes(
    new_failures: DataFrame, failure_log: DayPartitionedLog, bursts: DataFrame
) -> DataFrame:
    """Return the recomputed bursts around each list's new failures, plus tombstones for bursts merged into them."""

    def filter_overlapping(
        df: DataFrame, start_column: str, end_column: str, time_ranges: DataFrame
    ) -> DataFrame:
        joined_df = lookup(df, time_ranges, ["list_id"], "inner")
        return joined_df.where(
            (F.col(end_column) >= F.col("since"))
            & (F.col(start_column) <= F.col("until"))
        )

    def get_range_per_list(df: DataFrame, since: Column, until: Column) -> DataFrame:
        return df.groupBy("list_id").agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )

    # Cover any sequence of failures that is too short to be stored as a burst but close enough to merge with a new one.
    margin = F.make_dt_interval(
        secs=F.lit(fetching.BURST_GAP_SECONDS * (fetching.BURST_MIN_FAILURES - 1))
    )
    affected_ranges = get_range_per_list(
        new_failures, F.col("tried_at") - margin, F.col("tried_at") + margin
    )
    stale_bursts = filter_overlapping(
        bursts, "first_at", "last_at", affected_ranges
    ).select("list_id", "first_at", "last_at")
    expanded_ranges = get_range_per_list(
        affected_ranges.union(stale_bursts), F.col("since"), F.col("until")
    )
    days = (
        expanded_ranges.select(
            F.explode(F.sequence(F.to_date("since"), F.to_date("until")))
        )
        .distinct()
        .collect()
    )
    failures = filter_overlapping(
        failure_log.read(day for (day,) in days),
        "tried_at",
        "tried_at",
        expanded_ranges,
    )
    recomputed_bursts = fetching.failure_bursts(failures).withColumn(
        REMOVED, F.lit(False)
    )
    changes = recomputed_bursts.unionByName(
        stale_bursts.withColumn(REMOVED, F.lit(True)), allowMissingColumns=True
    )
    return first_per_key(changes, ["list_id", "first_at"], [REMOVED])


def detect_failure_bursts(
    fetch_responses: DataFrame, output: str, *, interval: str | None = None
) -> RunningStream:
    """Maintain bursts of failed fetch attempts per list in ``table``. A late failure may extend a burst or merge two.

    All failures are logged in ``failures``, partitioned by day; a micro-batch reads only the partitions it can affect.
    """
    spark = fetch_responses.sparkSession
    is_failure = fetching.classify_response(F.length("html")) != fetching.GOOD
    failures = fetch_responses.where(is_failure).select(
        "response_id", "list_id", "url", "tried_at"
    )
    failure_log = DayPartitionedLog(
        spark, f"{output}/failures", failures.schema, "tried_at"
    )
    table = KeyedTable(
        spark,
        f"{output}/table",
        ["list_id", "first_at"],
        StructType.fromDDL(BURSTS_SCHEMA),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            failure_log.append(new_failures := scratch.table(batch_df))
            table.upsert(
                _compute_burst_changes(new_failures, failure_log, table.read()),
                batch_id,
            )

    return start(deduplicate_stream(failures), write_batch, [table], output, interval)
