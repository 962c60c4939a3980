"""Parse RFC 4180 CSV content stored in a column, where Spark's CSV reader cannot be used."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Quoting can begin only at the start of a cell. An unclosed quote consumes the rest of the input.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_csv_records(content: Column) -> Column:
    """Split CSV content into records, header first, dropping the BOM and blank lines. Quoted line breaks are kept."""
    text = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _unquote(cell: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(cell, rf'(?s)"({_QUOTED_CONTENT_PATTERN})"?+(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def parse_csv_cells(record: Column) -> Column:
    """Parse a record into an array of cell values. Text after a closing quote is kept verbatim."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )
