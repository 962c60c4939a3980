"""CSV, JSON and TSV readers and writers. Each output is a directory of part files whose names sort in row order.

All values round-trip unchanged, including whitespace, quotes, backslashes, line breaks and literals such as NULL.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from docketry.functions.csv_text import BYTE_ORDER_MARK
from docketry.schema import LIST_JSON_KEYS
from docketry.sources.storage import overwrite_writer

# Cap output sizes: multiline CSV files are not splittable, and a JSON array must be parsed as a whole.
RECORDS_PER_CSV_FILE = 250_000
ENTRIES_PER_ARRAY = 10_000

_LIST_ARRAYS_SCHEMA = "crawl_id BIGINT, first_index INT, entries STRING"

_CSV_DIALECT = {"encoding": "UTF-8", "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
    "charToEscapeQuoteEscaping": '"',
}


def _build_string_schema(headers: Mapping[str, str]) -> StructType:
    return StructType(
        [StructField(header, StringType()) for header in headers.values()]
    )


def _rename_to_headers(df: DataFrame, headers: Mapping[str, str] | None) -> DataFrame:
    return df.select(*headers).toDF(*headers.values()) if headers else df


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite the CSV table at ``path``. ``headers`` selects and renames the columns.

    Each file starts with a byte-order mark, so that spreadsheet programs detect UTF-8, followed by a header.
    """
    df = _rename_to_headers(df, headers)
    first_column, *other_columns = df.columns
    options = (
        {"header": True, "maxRecordsPerFile": RECORDS_PER_CSV_FILE}
        | _CSV_DIALECT
        | _CSV_WRITE_OPTIONS
    )
    overwrite_writer(
        df.toDF(BYTE_ORDER_MARK + first_column, *other_columns), path
    ).options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share a header, which must match the schema. Without a schema, all columns are strings."""
    reader = spark.read.options(**_CSV_DIALECT, **_CSV_READ_OPTIONS)
    return (reader if schema is None else reader.schema(schema)).csv(path).fillna("")


def read_text_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output with the given headers, with all columns as strings."""
    return read_csv(spark, path, _build_string_schema(headers)).toDF(*headers)


def write_json(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Overwrite ``path`` with JSON Lines, using the headers as keys and leaving non-ASCII text unescaped."""
    overwrite_writer(_rename_to_headers(df, headers), path).options(
        ignoreNullFields=False
    ).json(path)


def read_text_json(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read ``write_json`` output with the given headers, with all columns as strings."""
    return (
        spark.read.schema(_build_string_schema(headers))
        .json(path, mode="FAILFAST")
        .toDF(*headers)
    )


def write_tab_separated(df: DataFrame, path: str, append: bool = False) -> None:
    """Overwrite a TSV table with a header, or append headerless rows to a log. Values are quoted only where needed."""
    options = (
        {"sep": "\t", "extension": "tsv", "header": not append}
        | _CSV_DIALECT
        | _CSV_WRITE_OPTIONS
    )
    (df.write.mode("append") if append else overwrite_writer(df, path)).options(
        **options
    ).csv(path)


def _list_entry_struct() -> Column:
    return F.struct(
        *(F.col(name).alias(json_key) for name, json_key in LIST_JSON_KEYS.items())
    )


def write_packed_lists(
    entries: DataFrame, path: str, entries_per_array: int = ENTRIES_PER_ARRAY
) -> None:
    """Overwrite ``path`` with JSON Lines, many lists per file. Each line has a ``crawl_id`` and its sorted ``entries``.

    Long lists are split across lines, with ``first_index`` giving the position of each line's first entry.
    """
    index = F.col("list_index")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(index, _list_entry_struct().alias("entry")))
    )["entry"]
    grouped = entries.groupBy(
        "crawl_id", (index - (index - 1) % entries_per_array).alias("first_index")
    )
    overwrite_writer(grouped.agg(sorted_entries.alias("entries")), path).json(path)


def read_packed_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_packed_lists`` output, keeping each array as a JSON string in ``entries``."""
    return spark.read.schema(_LIST_ARRAYS_SCHEMA).json(path, mode="FAILFAST")


def write_list_files(
    entries: DataFrame, path: str, entries_per_file: int = ENTRIES_PER_ARRAY
) -> None:
    """Overwrite the lists at ``path``, partitioned by crawl. Each file is a JSON array of entries in list order.

    Long lists are split across arrays. Each array is stored in its own ``first_index`` partition and written line by
    line.
    """
    index = F.col("list_index")
    prefix = F.when(index == F.col("first_index"), "[").otherwise(" ")
    suffix = F.when(
        (index % entries_per_file == 0) | (index == F.col("n_entries")), "]"
    ).otherwise(",")
    lines = (
        entries.withColumn("first_index", index - (index - 1) % entries_per_file)
        .repartition("crawl_id", "first_index")
        .sortWithinPartitions("crawl_id", "first_index", index)
        .select(
            "crawl_id",
            "first_index",
            F.concat(prefix, F.to_json(_list_entry_struct()), suffix).alias("line"),
        )
    )
    overwrite_writer(lines, path).partitionBy("crawl_id", "first_index").options(
        partitionOverwriteMode="static"
    ).text(path)


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_list_files`` output, with the same columns as ``read_packed_lists``."""
    return spark.read.schema(_LIST_ARRAYS_SCHEMA).text(path, wholetext=True)
