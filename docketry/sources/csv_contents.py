"""Parse CSV files that each have their own header, which Spark's CSV reader does not support."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.csv_text import parse_csv_cells, split_csv_records
from docketry.functions.text import null_to_empty
from docketry.operators.groups import block_filter_pushdown


def find_header_positions(header: Column, headers: Mapping[str, str]) -> Column:
    """Return the first 1-based position of each expected name in a file's header record, or 0 if it is missing."""
    expected_names = F.lit(list(headers.values()))

    def find_positions(names: Column) -> Column:
        return F.transform(
            expected_names, lambda name: F.array_position(names, name).cast("int")
        )

    return F.transform(F.array(parse_csv_cells(header)), find_positions)[0]


def extract_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Replace ``_record`` and ``_places`` (from ``find_header_positions``) with the columns listed in ``headers``."""
    other_columns = df.drop("_record", "_places").columns
    parsed_df = block_filter_pushdown(
        df.select(
            *other_columns, "_places", parse_csv_cells(F.col("_record")).alias("_cells")
        )
    )
    selected_cells = F.transform(
        "_places", lambda pos: F.when(pos > 0, null_to_empty(F.get("_cells", pos - 1)))
    )
    columns = (
        F.col("_picked")[index].alias(name) for index, name in enumerate(headers)
    )
    return parsed_df.withColumn("_picked", selected_cells).select(
        *other_columns, *columns
    )


def scan_csv_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse the CSV text in ``content`` into one row per record, using each file's own header.

    ``headers`` maps output columns to their header names. A column is null for files whose header does not include it.
    """
    other_columns = files.drop("content").columns
    records = F.col("_records")
    records_df = (
        files.select(
            *other_columns, split_csv_records(F.col("content")).alias("_records")
        )
        .withColumn("_places", find_header_positions(F.get(records, 0), headers))
        .select(
            *other_columns,
            "_places",
            F.posexplode(F.slice(records, 2, F.size(records))).alias(
                "_offset", "_record"
            )
        )
        # Repartition before parsing to avoid skew, since one file may contain a large share of the records.
        .repartition("_offset", "_record")
    )
    return extract_columns(records_df.drop("_offset"), headers)
