"""A persistent inverted index of decisions that answers literal keyword searches without a full scan.

Chinese has no spaces between words, so the index uses character unigrams and bigrams. Each write adds a segment of two
tables. ``texts`` holds the decisions in numbered rows, sorted by judgment date and partitioned by ``shelf`` into one
file per partition. ``grams`` holds the postings, sorted by n-gram: for each n-gram and block of 64 rows, a bitmap of
the rows containing it and their date range. A keyword can only occur in rows that contain all of its n-grams. Only
those candidates are fetched and searched, so the results have no false negatives or false positives.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.errors import MissingInputError
from docketry.functions.text import character_ngrams
from docketry.operators.bloom import apply_bloom_filter
from docketry.operators.groups import lookup
from docketry.schema import TABLE_SCHEMAS
from docketry.session import limit, get_shuffle_partitions
from docketry.sources.batch_log import BatchLog
from docketry.sources.storage import (
    list_committed_folders,
    materialize_with_metrics,
    overwrite_writer,
    write_table,
)

_TEXTS_SCHEMA = f"{TABLE_SCHEMAS['decision_texts']}, segment INT, row_no BIGINT"
_POSTINGS_SCHEMA = "gram BIGINT, segment INT, shelf BIGINT, block BIGINT, bits BIGINT, first_day DATE, last_day DATE"
_ROW = ["segment", "row_no"]
_BLOCK = ["segment", "shelf", "block"]
_BLOCK_ROWS = 64

# Maximum number of n-grams or row numbers pushed down to the Parquet reader to skip non-matching row groups.
_MAX_PUSHED_VALUES = 20_000
_ROW_GROUP_BYTES = 4 << 20


def _hash_ngrams(text: Column, size: int) -> Column:
    return F.array_distinct(
        F.transform(character_ngrams(text, size), lambda ngram: F.crc32(ngram))
    )


def _row_bitmask(row_no: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (row_no % _BLOCK_ROWS).cast("int")
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    """Build the postings table. A block's rows are contiguous, so its n-grams are aggregated before the shuffle."""
    body, row_no = F.col("body"), F.col("row_no")
    rows = texts.withColumns(
        {
            "block": F.call_function("div", row_no, F.lit(_BLOCK_ROWS)),
            "bit": _row_bitmask(row_no),
        }
    )
    ngrams = rows.withColumn(
        "gram", F.explode(F.concat(_hash_ngrams(body, 1), _hash_ngrams(body, 2)))
    )
    postings = ngrams.groupBy("gram", *_BLOCK).agg(
        F.bit_or("bit").alias("bits"),
        F.min("judge_date").alias("first_day"),
        F.max("judge_date").alias("last_day"),
    )
    return postings.repartitionByRange("gram", "block").sortWithinPartitions(
        "gram", "block"
    )


def _prefilter_by_values(
    rows: DataFrame, lookup_df: DataFrame, n_values: int, column: str
) -> DataFrame:
    """Drop, at scan time, nearly all rows whose integer ``column`` has no match in the materialized ``lookup_df``."""
    if n_values > _MAX_PUSHED_VALUES:
        return apply_bloom_filter(rows, lookup_df, F.xxhash64(column), n_values)
    values = lookup_df.agg(F.array_join(F.collect_set(column), ",")).first()[0]
    return rows.where(f"{column} IN ({values or 'NULL'})")


@dataclass(frozen=True)
class SearchIndex:
    """An index stored in a folder. Writing its postings commits a segment, so an interrupted write has no effect."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether an index has been built at the path."""
        return bool(self._segments())

    def build(self, decisions: DataFrame) -> DataFrame:
        """Index the decisions, replacing any existing index, and return them as stored.

        Building from ``decisions()`` compacts the segments. Earlier segments are no longer read and may be expired.
        """
        return self._write_segment(decisions, "built")

    def add(self, decisions: DataFrame) -> DataFrame:
        """Index the decisions whose ``doc_id`` is new, and return them as stored. Existing texts are not read."""
        min_id, max_id = decisions.agg(F.min("doc_id"), F.max("doc_id")).first()
        existing = self.decisions().where(F.col("doc_id").between(min_id, max_id))
        return self._write_segment(
            decisions.join(existing, "doc_id", "left_anti"), "added"
        )

    def withdraw(self, decisions: DataFrame) -> DataFrame:
        """Soft-delete the decisions with these ``doc_id`` values, and return the ids that were indexed.

        Only their row numbers are recorded, as tombstones; no text is read. The texts stay in their segments and are
        excluded from searches and the next build. A withdrawn ``doc_id`` can be added again with a corrected text.
        """
        log = self._withdrawals()
        rows = self._current_texts().join(
            decisions.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return log.append(rows, len(log.numbers())).select("doc_id")

    def decisions(self) -> DataFrame:
        """Return all indexed decisions. They are stored in date order, so ``judge_date`` filters can skip data."""
        return self._current_texts().drop(*_ROW)

    def candidates(
        self,
        keywords: DataFrame,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Pair each distinct ``keyword`` with its candidate decisions: all matches, plus a few false positives.

        The optional dates are inclusive bounds on the judgment date. Null and empty keywords are ignored.
        """
        keyword = F.col("keyword")
        segments = self._required_segments()
        ngram_hashes = F.when(
            F.length(keyword) == 1, _hash_ngrams(keyword, 1)
        ).otherwise(_hash_ngrams(keyword, 2))
        queries = (
            keywords.select(keyword)
            .where(keyword != "")
            .distinct()
            .withColumn("grams", ngram_hashes)
        )
        query_ngrams, counts = materialize_with_metrics(
            queries.select(
                keyword,
                F.size("grams").alias("n_grams"),
                F.explode("grams").alias("gram"),
            ),
            n=F.count("*"),
        )

        def filter_by_date(
            rows: DataFrame, min_date_col: str, max_date_col: str
        ) -> DataFrame:
            rows = (
                rows
                if start_date is None
                else rows.where(F.col(max_date_col) >= start_date)
            )
            return (
                rows
                if end_date is None
                else rows.where(F.col(min_date_col) <= end_date)
            )

        postings = self.spark.read.schema(_POSTINGS_SCHEMA).parquet(
            *(f"{self.path}/grams/{name}" for name in segments.values())
        )
        pruned = _prefilter_by_values(
            filter_by_date(postings, "first_day", "last_day"),
            query_ngrams,
            counts["n"],
            "gram",
        )
        per_block = lookup(pruned, query_ngrams, ["gram"], "inner").groupBy(
            keyword, "n_grams", *_BLOCK
        )
        intersections = per_block.agg(
            F.bit_and("bits").alias("bits"), F.count("*").alias("n_found")
        )
        block_start = F.col("block") * _BLOCK_ROWS
        block_rows = F.sequence(block_start, block_start + _BLOCK_ROWS - 1)
        row_nos = F.filter(
            block_rows,
            lambda row_no: _row_bitmask(row_no).bitwiseAND(F.col("bits")) != 0,
        )
        matching_blocks = intersections.where("n_found = n_grams AND bits != 0")
        rows = self._not_withdrawn(
            matching_blocks.withColumn("row_no", F.explode(row_nos))
        )

        # Safe to collect: there are no more partitions than files, whose names the driver holds for any scan.
        partitions = F.collect_set(F.format_string("%06d/shelf=%d", "segment", "shelf"))
        rows, metrics = materialize_with_metrics(
            rows.select(keyword, *_ROW, "shelf"), n=F.count("*"), shelves=partitions
        )
        texts = filter_by_date(
            self._texts(metrics["shelves"]), "judge_date", "judge_date"
        )
        return (
            _prefilter_by_values(texts, rows, metrics["n"], "row_no")
            .join(rows.drop("shelf"), _ROW)
            .drop(*_ROW)
        )

    def _segments(self) -> dict[int, str]:
        """Return the folders of the latest build and all later additions, keyed by segment id."""
        names = list_committed_folders(
            self.spark, f"{self.path}/grams", "[0-9]*-{built,added}"
        )
        last_build_idx = max(
            (i for i, name in enumerate(names) if name.endswith("built")), default=0
        )
        return {int(name.partition("-")[0]): name for name in names[last_build_idx:]}

    def _required_segments(self) -> dict[int, str]:
        if segments := self._segments():
            return segments
        raise MissingInputError(
            f"There is no search index at {self.path}: build one first."
        )

    def _withdrawals(self) -> BatchLog:
        """Return the tombstone log of rows withdrawn since the latest build."""
        folder = f"{self.path}/withdrawn/{min(self._required_segments()):06d}"
        return BatchLog(
            self.spark,
            folder,
            StructType.fromDDL("doc_id BIGINT, segment INT, row_no BIGINT"),
        )

    def _not_withdrawn(self, rows: DataFrame) -> DataFrame:
        log = self._withdrawals()
        return (
            rows if log.version() is None else rows.join(log.read(), _ROW, "left_anti")
        )

    def _current_texts(self) -> DataFrame:
        return self._not_withdrawn(
            self._texts(
                [f"{segment_id:06d}" for segment_id in self._required_segments()]
            )
        )

    def _texts(self, folders: list[str]) -> DataFrame:
        paths = (f"{self.path}/texts/{folder}" for folder in folders)
        return self.spark.read.schema(_TEXTS_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write_segment(self, decisions: DataFrame, kind: str) -> DataFrame:
        segment_id = max(self._segments(), default=-1) + 1
        sort_keys = ["judge_date", "doc_id"]
        segment_name = f"{segment_id:06d}"
        rows_per_file = limit(self.spark, "spark.docketry.textsPerShelf")
        # The sort keys define a total order, so a retried task assigns the same row numbers.
        repartitioned = decisions.repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_keys
        )
        sorted_df = repartitioned.dropDuplicates(sort_keys).sortWithinPartitions(
            sort_keys
        )
        numbered = sorted_df.withColumns(
            {"segment": F.lit(segment_id), "row_no": F.monotonically_increasing_id()}
        )
        output_df = numbered.withColumn("shelf", F.expr(f"row_no div {rows_per_file}"))
        folder = f"{self.path}/texts/{segment_name}"
        writer = overwrite_writer(
            output_df.sortWithinPartitions("shelf", "row_no"), folder
        ).partitionBy("shelf")
        writer.option("partitionOverwriteMode", "static").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(folder)

        texts = self.spark.read.schema(f"{_TEXTS_SCHEMA}, shelf BIGINT").parquet(folder)
        write_table(_build_postings(texts), f"{self.path}/grams/{segment_name}-{kind}")
        return texts.drop(*_ROW, "shelf")
