"""Exact deduplication against a persistent index of text digests. Only built-in Spark functions are used."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError
from docketry.llm.rows import select_kept_rows, row_key, sanitize_text
from docketry.llm.tables import BucketedTable
from docketry.operators.groups import lookup
from docketry.session import get_shuffle_partitions
from docketry.sources.storage import materialize, read_text_file, write_text_file

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text after collapsing each run of ASCII whitespace to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """An index of all text digests seen so far, with the id and batch of the document retained for each.

    The index is a directory of Parquet files, bucketed and sorted by digest. Each new batch is reduced to its distinct
    digests, and only those are shuffled. A sort-merge anti-join against the buckets finds the new digests, which are
    then appended. Concurrent writers are not supported.

    ``n_buckets`` is fixed when the index is created, and defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        metadata_path = f"{path}/_buckets"
        if not (stored_buckets := read_text_file(spark, metadata_path)):
            write_text_file(
                spark,
                metadata_path,
                stored_buckets := str(n_buckets or get_shuffle_partitions(spark)),
            )
        if n_buckets not in (None, int(stored_buckets)):
            raise InvalidConfigError(
                f"The index at {path} has {stored_buckets} buckets, not {n_buckets}."
            )
        self._table = BucketedTable(
            spark,
            path,
            "digest BINARY, keep_id BIGINT, batch STRING",
            "digest",
            int(stored_buckets),
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with ``digest``, ``keep_id`` and ``batch``."""
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(
        self,
        docs: DataFrame,
        batch: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index a named batch of documents with integer ids and flag which rows to keep.

        Returns the id with ``keep_id`` (the document retained for this text), ``group_size`` (the number of rows in the
        batch with this text), ``kept`` and ``text_sha256``. Earlier batches take precedence; within a batch, the
        smallest id is kept. Re-adding a batch under the same name is idempotent, so a failed run can be retried.

        Texts are hashed in full regardless of length, and null text is treated as empty. Null ids sort last. Only one
        of several identical rows is kept. An empty batch returns no rows. Other columns are not read.
        """
        return self._judge(docs, batch, id_col, text_col).select(
            F.col("row_key.id").alias(id_col),
            "keep_id",
            "group_size",
            "kept",
            "text_sha256",
        )

    def keep_new(
        self,
        docs: DataFrame,
        batch: str,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Index the batch as ``add`` does and return the retained rows with all their columns."""
        keep_flags = materialize(
            self._judge(docs, batch, id_col, text_col).select("row_key", "kept")
        )
        return select_kept_rows(docs, row_key(id_col, text_col), keep_flags, text_col)

    def _judge(
        self, docs: DataFrame, batch: str, id_col: str, text_col: str
    ) -> DataFrame:
        rank = F.struct(
            F.isnull(id_col),
            F.col(id_col).cast("bigint").alias("id"),
            F.monotonically_increasing_id(),
        )
        digest = text_digest(sanitize_text(text_col)).alias("digest")
        rows = materialize(
            docs.select(row_key(id_col, text_col), rank.alias("rank"), digest)
        )
        groups = materialize(
            rows.groupBy("digest").agg(
                F.min("rank").alias("first"), F.count("*").alias("group_size")
            )
        )

        new_entries = self.unseen(groups).select("digest", "first.id", F.lit(batch))
        self._table.append(new_entries.repartition(self._table.n_buckets, "digest"))

        indexed = groups.join(self.entries().hint("merge"), "digest")
        return lookup(rows, indexed, ["digest"], "inner", sized_by=rows).withColumns(
            {
                "kept": (F.col("batch") == batch) & (F.col("rank") == F.col("first")),
                "text_sha256": F.lower(F.hex("digest")),
            }
        )
