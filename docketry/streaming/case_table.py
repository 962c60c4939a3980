"""Streaming jobs that maintain the case table and its win rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.cells import to_category, win_score
from docketry.operators.groups import (
    block_filter_pushdown,
    hash_prefixed_keys,
    last_per_key,
)
from docketry.plans.cases import VALUE_COLUMNS
from docketry.plans.exporting import clean_columns, parse_failed
from docketry.sources.batch_log import BatchLog
from docketry.sources.keyed_table import REMOVED, STORED, KeyedTable
from docketry.sources.storage import Scratch
from docketry.streaming.runner import RunningStream, aggregate_with_new_flag, start

WIN_RATES_SCHEMA = "province STRING, n_cases BIGINT, n_scored BIGINT, score_sum DOUBLE, win_rate DOUBLE"


def upsert_cases(
    preview_rows: DataFrame, output: str, *, interval: str | None = None
) -> RunningStream:
    """Clean and upsert each file's latest valid row into ``table``; append rows with parse errors to ``quarantine``."""
    spark = preview_rows.sparkSession
    columns = ["source_file", *VALUE_COLUMNS, "parsed_at"]
    table = KeyedTable(
        spark, f"{output}/table", ["source_file"], preview_rows.select(columns).schema
    )
    quarantine = BatchLog(spark, f"{output}/quarantine", preview_rows.schema)
    # Give each failed parse its own grouping key, so failed and valid rows never overwrite each other.
    keyed_df = preview_rows.withColumn(
        "failed_at", F.when(parse_failed(), F.col("parsed_at"))
    )
    latest_row = F.max_by(F.struct(*preview_rows.columns), "parsed_at").alias("row")
    latest_df = aggregate_with_new_flag(
        keyed_df, hash_prefixed_keys("source_file", "failed_at"), latest_row
    ).select("row.*", "is_new")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Caching the micro-batch directly fails because it reports a sort order on columns it no longer has.
        cached_df = block_filter_pushdown(batch_df).persist()
        try:
            quarantine.append(
                cached_df.where(parse_failed() & F.col("is_new")), batch_id
            )
            table.upsert(
                clean_columns(cached_df.where(~parse_failed()), VALUE_COLUMNS).select(
                    columns
                ),
                batch_id,
            )
        finally:
            cached_df.unpersist()

    return start(latest_df, write_batch, [quarantine, table], output, interval)


def _province_delta(export: Column, sign: int) -> Column:
    """Return an export's delta to its province's totals. ``sign`` is 1 to add the export or -1 to retract it."""
    increments = {
        "n_cases": F.lit(1),
        "n_scored": F.isnotnull(export["score"]).cast("int"),
    }
    counts = (
        (sign * increment).cast("long").alias(name)
        for name, increment in increments.items()
    )
    score_sum = (sign * F.zeroifnull(export["score"])).alias("score_sum")
    return F.struct(export["province"].alias("province"), *counts, score_sum)


def track_win_rates(
    case_rows: DataFrame, output: str, *, interval: str | None = None
) -> RunningStream:
    """Maintain counts and win rates per province in ``table``, based on each file's latest export.

    Each file's contribution is stored in ``files``, so a micro-batch can look it up and retract it when the file is
    re-exported.
    """
    spark = case_rows.sparkSession
    score = win_score(F.col("outcome")).alias("score")
    exports = case_rows.select(
        "source_file",
        "exported_at",
        to_category(F.col("province")).alias("province"),
        score,
    )
    files_table = KeyedTable(spark, f"{output}/files", ["source_file"], exports.schema)
    table = KeyedTable(
        spark, f"{output}/table", ["province"], StructType.fromDDL(WIN_RATES_SCHEMA)
    )
    derived_columns = {
        "win_rate": F.try_divide("score_sum", "n_scored"),
        REMOVED: F.col("n_cases") == 0,
    }
    is_newer = F.isnull(STORED) | (F.col("exported_at") > F.col(STORED)["exported_at"])
    deltas = F.array(
        _province_delta(F.struct("province", "score"), 1),
        _province_delta(F.col(STORED), -1),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(spark) as scratch:
            latest_df = last_per_key(batch_df, ["source_file"], ["exported_at"])
            updates = scratch.table(
                files_table.with_stored(latest_df, scratch).where(is_newer)
            )
            # Write the totals first: a replayed batch can only recompute them while the previous exports are stored.
            table.upsert(
                table.plus(updates.select(F.inline(deltas)).dropna()).withColumns(
                    derived_columns
                ),
                batch_id,
            )
            files_table.upsert(updates, batch_id)

    return start(exports, write_batch, [files_table, table], output, interval)
