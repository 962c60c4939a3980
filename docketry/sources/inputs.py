"""Readers for job inputs, which may be Parquet tables, another job's output or standalone files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.errors import MissingInputError
from docketry.operators.bloom import apply_bloom_filter
from docketry.operators.ordered import number_rows
from docketry.schema import PREVIEW_COLUMNS, TARGET_TERM, headers
from docketry.sources.csv_contents import scan_csv_files
from docketry.sources.files import read_csv, read_list_files, read_packed_lists
from docketry.sources.folders import list_files, with_content, exclude_hidden_files
from docketry.sources.keyed_table import KeyedTable
from docketry.sources.loose_csv import read_csv_files
from docketry.sources.loose_json import read_json_arrays
from docketry.sources.storage import (
    Scratch,
    exists,
    file_format,
    is_committed,
    require_path,
)
from docketry.sources.tables import read_table, spread


def to_page_rows(files: DataFrame, folder: str) -> DataFrame:
    """Convert a file listing of ``folder`` to page table rows, keeping ``n_bytes`` and ``file_path``."""
    landed_at = F.col("modified_at").alias("landed_at")
    return with_content(files, folder).select(
        "source_file", "content", landed_at, "n_bytes", "file_path"
    )


def read_pages(
    spark: SparkSession,
    path: str,
    for_parsing: bool = False,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Read pages as ``(source_file, content, landed_at)`` from a page table, a page store or a directory of files.

    For a page store, ``needed`` is an optional materialized table of keys that restricts which pages are read.
    """
    require_path(spark, path, "pages")
    page_store = KeyedTable(spark, path, ["source_file"])
    if page_store.exists():
        return page_store.read() if needed is None else page_store.find(needed)
    if file_format(spark, path) == "parquet":
        pages = read_table(spark, path, "raw_pages")
        return spread(pages) if for_parsing else pages
    return to_page_rows(list_files(spark, path, recursive=True), path)


def reread_pages(
    spark: SparkSession, path: str, manifest: DataFrame, n_files: int
) -> DataFrame:
    """Read the pages in a materialized manifest, without relisting or shuffling the other pages."""
    if KeyedTable(spark, path, ["source_file"]).exists():
        return read_pages(spark, path, needed=manifest)
    if file_format(spark, path) != "parquet":
        return to_page_rows(manifest, path)
    candidates = apply_bloom_filter(
        read_pages(spark, path), manifest, F.xxhash64("source_file"), n_files
    )
    return candidates.join(manifest, "source_file", "left_semi")


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read lists from a Parquet table, the list job's output or standalone JSON files (which populate ``list_path``).

    The list job's output uses the crawl ID as ``list_id``, while standalone files are numbered in name order. In both
    cases long lists span multiple rows, with ``first_index`` giving the position of each row's first entry.
    """
    require_path(spark, path, "list files")
    null_path = F.lit(None).cast("string")
    input_format = file_format(spark, path)
    if input_format == "parquet":
        return read_table(spark, path, "list_files").withColumn("list_path", null_path)
    if is_committed(spark, path):
        arrays = (read_packed_lists if input_format == "json" else read_list_files)(
            spark, path
        )
        return arrays.select(
            F.col("crawl_id").alias("list_id"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("written_at"),
            F.lit(0).alias("max_items"),
            F.col("entries").alias("content"),
            null_path.alias("list_path"),
            "first_index",
        )
    files = number_rows(
        exclude_hidden_files(list_files(spark, path, recursive=True)),
        [],
        ["source_file"],
        "list_id",
    )
    return read_json_arrays(files, path).select(
        "list_id",
        F.col("modified_at").alias("written_at"),
        F.lit(0).alias("max_items"),
        "content",
        F.col("file_path").alias("list_path"),
        "first_index",
    )


def _cast_known_columns_to_string(
    df: DataFrame, column_headers: Mapping[str, str]
) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {header: name for name, header in column_headers.items()}
    )
    missing_columns = [
        F.lit(None).alias(name)
        for name in column_headers
        if name not in renamed_df.columns
    ]
    return renamed_df.select("*", *missing_columns).select(
        *(F.col(name).cast("string") for name in column_headers)
    )


def read_case_cells(
    spark: SparkSession,
    path: str,
    description: str,
    term: str = TARGET_TERM,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read ``PREVIEW_COLUMNS`` and ``extra_columns`` from a preview or case table as strings; missing columns are null.

    The path may contain a Parquet table of rows or of CSV file contents, a keyed case table, a job's CSV output,
    or standalone CSV files. Each standalone file may have its own header.
    """
    require_path(spark, path, description)
    column_headers = headers((*PREVIEW_COLUMNS, *extra_columns), term)
    keyed_table = KeyedTable(spark, path, ["source_file"])
    if keyed_table.exists():
        return _cast_known_columns_to_string(keyed_table.read(), column_headers)
    if file_format(spark, path) == "parquet":
        df = spark.read.parquet(path)
        if "content" in df.columns:
            return scan_csv_files(df.select("content"), column_headers)
        return _cast_known_columns_to_string(df, column_headers)
    if is_committed(spark, path):
        return _cast_known_columns_to_string(read_csv(spark, path), column_headers)
    if not file_format(spark, path):
        raise MissingInputError(f"Cannot find the {description} in {path}.")
    return read_csv_files(spark, path, column_headers)


def read_provinces(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read the province lookup table. Without a path, return None, which selects the built-in table."""
    return read_table(spark, path, "provinces") if path else None


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file at or under ``path`` is added, removed or written."""
    if not exists(spark, path):
        return "absent"
    with Scratch(spark) as scratch:
        if file_format(spark, path) == "parquet":
            files = (
                spark.read.format("binaryFile")
                .load(path, recursiveFileLookup=True)
                .drop("content")
            )
        else:
            files = list_files(spark, path, recursive=True, scratch=scratch)
        return "{} files, hash {}".format(
            *files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first()
        )
