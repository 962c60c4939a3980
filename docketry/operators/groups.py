"""Skew-resistant deduplication, top-k selection and joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.session import limit

KEY_HASH, _SALT = "_key_hash", "_salt"

# Only this many of the most frequent keys are salted. Any other key then has under a thousandth of the rows.
_MAX_FREQUENT_KEYS = 1000

# Frequencies are estimated from a sample in which a key at the size limit has about this many rows.
_SAMPLED_ROWS_AT_LIMIT = 100

_SALTS_PER_PARTITION, _TOP_K_SALTS = 4, 256


def hash_prefixed_keys(*keys: Column | str) -> list:
    """Return the keys prefixed with their hash, to speed up sort-based grouping.

    Spark compares an eight-byte sort prefix in place and fetches the rows only on a tie. Case numbers, file names and
    addresses mostly share a common prefix; their hashes do not.
    """
    return [F.xxhash64(*keys).alias(KEY_HASH), *keys]


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that orders timestamps newest first, for use alongside ascending keys in one struct."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01'") - F.col(timestamp_col)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    keep_hash: bool = False,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*hash_prefixed_keys(*keys)).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    hash_cols = [KEY_HASH] if keep_hash else []
    return deduped.select(*hash_cols, *keys, "_row.*").select(*hash_cols, *rows.columns)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in the given order, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], keep_hash: bool = False
) -> DataFrame:
    """Return the last row per key in the given order, using partial aggregation before the shuffle.

    ``keep_hash`` adds the column ``KEY_HASH``. The result is partitioned and sorted by it and the keys, so two such
    results join on those columns without another shuffle or sort.
    """
    return _deduplicate_by_key(rows, keys, order, F.max_by, keep_hash)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Up to a configured threshold on ``k``, Spark's window group limit keeps only ``k`` rows per key in each task before
    the shuffle. Above that threshold, a salted first pass does the same.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*hash_prefixed_keys(*partition_cols)).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = select_top_k(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_TOP_K_SALTS))
        )
    return select_top_k(rows, *keys)


def find_skewed_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that exceed the per-task row limit, estimated from a sample of the key columns."""
    max_rows = limit(rows.sparkSession, "spark.docketry.maxGroupRows")
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    key_counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .count()
    )
    skewed = (
        key_counts.where(F.col("count") > max_rows * fraction)
        .orderBy(F.desc("count"))
        .limit(_MAX_FREQUENT_KEYS)
    )
    return [row.hash for row in skewed.collect()]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
    frequent: Sequence[int] = (),
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with one or a few rows per skewed key.

    ``sized_by`` is a DataFrame that is cheap to scan and has about the same key counts as ``rows``. Its skewed keys
    are salted: their rows are spread across all tasks, and the matching lookup rows are replicated for each salt.
    Several joins can share one sample by passing the result of ``find_skewed_key_hashes`` as ``frequent`` instead.

    With neither, adaptive query execution splits skewed partitions. It does so only if both sides come directly from
    a shuffle, which a table just grouped by the same keys does not; also joining on the key hash forces that shuffle.
    """
    left, right = (
        side.withColumn(KEY_HASH, F.xxhash64(*keys)) for side in (rows, table)
    )
    join_keys = [KEY_HASH, *keys]
    if sized_by is not None:
        frequent = find_skewed_key_hashes(sized_by, keys)
    if frequent:
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = F.when(
            F.col(KEY_HASH).isin(frequent), _SALTS_PER_PARTITION * n_partitions
        ).otherwise(1)
        left = left.withColumn(_SALT, F.pmod(F.hash(*rows.columns), n_salts))
        right = right.withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        join_keys.append(_SALT)
    return left.join(right, join_keys, how).drop(KEY_HASH, _SALT)


def block_filter_pushdown(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, preventing predicate pushdown past this point. Adds no shuffle.

    Catalyst pushes down a filter on a derived column by inlining the column's whole expression into the filter,
    which multiplies the work when the column comes from parsing text.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))
