"""Helpers to key, enrich and filter the rows of a document table, regardless of its other columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.bloom import split_by_bloom_filter
from docketry.operators.groups import lookup
from docketry.session import limit_arrow_batch_size
from docketry.sources.storage import materialize


def sanitize_text(column: str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build ``row_key``, the key for joining results back to their rows. Unlike the id alone, it distinguishes texts
    with duplicate or null ids."""
    # Make the fields nullable to match a key read from Parquet; otherwise a join needs a cast and an extra shuffle.
    fields = {"id": F.col(id_col), "text_hash": F.xxhash64(text_col)}
    return F.struct(
        *(F.when(part.isNotNull(), part).alias(name) for name, part in fields.items())
    ).alias("row_key")


def min_row_key(key: str = "row_key") -> Column:
    """Return an aggregate that selects the row key with the lowest id. Null ids sort last; text hashes break ties."""
    return F.min(
        F.struct(F.col(key)["id"].isNull().alias("anonymous"), F.col(key).alias("key"))
    )["key"]


def columns_except(docs: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``excluded``, ignoring case."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in docs.columns if name.lower() not in excluded_lower]


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct, computed once per row in Python, into columns that replace any with the same names."""
    limit_arrow_batch_size(docs.sparkSession)
    new_cols = F.inline(F.array(struct_col))
    passthrough_cols = columns_except(docs, docs.select(new_cols).columns)
    return docs.select(
        *("`" + name.replace("`", "``") + "`" for name in passthrough_cols), new_cols
    )


def _select_with_columns(
    docs: DataFrame, joined: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in columns_except(docs, columns)
    )
    return joined.select(
        *passthrough_cols, *(column.alias(name) for name, column in columns.items())
    )


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, **columns: Column
) -> DataFrame:
    """Left-join ``results`` and add columns computed from each row's result, or from nulls for unmatched rows.

    ``results`` must have at most one row per ``row_key``. The new columns replace any with the same names.
    """
    return _select_with_columns(
        docs,
        lookup(docs.select(key, F.struct("*").alias("row")), results, ["row_key"]),
        columns,
    )


def split_by_possible_match(
    keyed_rows: DataFrame, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``row_key`` may be in a materialized table and the rest, without a shuffle."""
    return split_by_bloom_filter(
        keyed_rows, table, F.xxhash64("row_key"), table.count()
    )


def join_sparse_results(
    docs: DataFrame, key: Column, results: DataFrame, **columns: Column
) -> DataFrame:
    """Like ``join_results``, for when few rows match. Definite non-matches skip the join, so they are not shuffled."""
    results = materialize(results)
    candidates, unmatched = split_by_possible_match(
        docs.select(key, F.struct("*").alias("row")), results
    )
    joined = lookup(candidates, results, ["row_key"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return _select_with_columns(docs, joined, columns)


def drop_rows(docs: DataFrame, key: Column, drop_keys: DataFrame) -> DataFrame:
    """Drop rows whose ``row_key`` is in the materialized ``drop_keys``. Only Bloom filter matches are shuffled."""
    candidates, unmatched = split_by_possible_match(
        docs.select(key, F.struct("*").alias("row")), drop_keys
    )
    return unmatched.union(
        lookup(candidates, drop_keys.select("row_key"), ["row_key"], "left_anti")
    ).select("row.*")


def select_kept_rows(
    docs: DataFrame, key: Column, keep_flags: DataFrame, text_col: str
) -> DataFrame:
    """Return the rows marked as ``kept`` in ``keep_flags``, a materialized table with a ``row_key`` for every row.

    Only Bloom filter matches for the dropped keys are shuffled. If several rows share a kept key, the one that sorts
    first by its other columns is retained.
    """
    candidates, unmatched = split_by_possible_match(
        docs.select(key, F.struct("*").alias("row")), keep_flags.where("NOT kept")
    )
    deduplicated = candidates.groupBy("row_key").agg(
        F.min_by("row", F.to_json(F.col("row").dropFields(text_col)))
    )
    return unmatched.union(
        deduplicated.join(keep_flags.where("kept"), "row_key", "left_semi")
    ).select("row.*")
