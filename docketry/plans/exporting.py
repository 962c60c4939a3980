"""Transform the parser's preview into case table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.text import null_to_empty, trim
from docketry.schema import FIELDS

# Null placeholders (exact match) that the export replaces with an empty string, before and after trimming respectively.
BLANKED_AS_WRITTEN = ("nan", "NaN", "None")
BLANKED_WHEN_TRIMMED = ("nan", "NaT")

EXPORT_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clean columns for export: trim values and replace nulls and null placeholders with empty strings."""

    def replace_nulls(name: str, placeholders: Sequence[str]) -> Column:
        return F.when(~F.col(name).isin(*placeholders), F.col(name)).otherwise("")

    trimmed = df.withColumns(
        {name: trim(replace_nulls(name, BLANKED_AS_WRITTEN)) for name in columns}
    )
    return trimmed.withColumns(
        {name: replace_nulls(name, BLANKED_WHEN_TRIMMED) for name in columns}
    )


def clean_preview(
    preview: DataFrame, keep_snippet: bool = False, keep_file_names: bool = False
) -> DataFrame:
    """Select and clean the case table's columns in order. ``keep_file_names`` preserves ``source_file`` as a key."""
    columns = [
        *FIELDS,
        "source_file",
        "doc_title",
        *(["raw_amount_snippet"] if keep_snippet else []),
    ]
    columns_to_clean = [
        name for name in columns if name != "source_file" or not keep_file_names
    ]
    return clean_columns(preview.select(*columns), columns_to_clean)


def with_export_time(cases: DataFrame, run_time: datetime) -> DataFrame:
    """Add the export timestamp as the string column ``exported_at``."""
    return cases.withColumn("exported_at", F.lit(run_time.strftime(EXPORT_TIME_FORMAT)))


def parse_failed() -> Column:
    """Check whether a preview row represents a page that failed to parse."""
    return null_to_empty("parse_error") != ""
