"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from docketry.schema import TABLE_SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with nulls."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_rows(
    output_dir: Path,
    table_name: str,
    rows: Iterable[dict],
    file_name: str | None = None,
) -> str:
    """Write rows to a Parquet file with the named table's schema and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"{file_name or table_name}.parquet"
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(
    sql: str, data_dir: str | None = None, **tables: Iterable[dict]
) -> list[dict]:
    """Run DuckDB SQL on the Parquet tables in `data_dir`. Rows in `tables` add or override tables by name."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            if path.stem not in tables:
                conn.read_parquet(str(path)).create_view(path.stem)
        for name, rows in tables.items():
            conn.register(name, create_arrow_table(name, rows))
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> list:
    items = sorted(row.items(), key=lambda item: (isinstance(item[1], float), item[0]))
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for _, value in items
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with a relative tolerance of 1e-9 for doubles."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert row.keys() == expected_row.keys()
        diffs = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_equal(row[col], expected_row[col])
        }
        assert not diffs, f"{diffs} in {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class Exchange(NamedTuple):
    columns: set[str]
    types: set[str]
    n_rows: int


class Scan(NamedTuple):
    n_files: int
    n_rows: int


def _executed_nodes(df: DataFrame) -> Iterator:
    df = df.select("*")
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += (node.children().apply(i) for i in range(node.children().size()))


def collect_exchanges(df: DataFrame) -> list[Exchange]:
    """Run the query and return the column names, data types and number of rows written for each shuffle."""
    exchanges = []
    for node in (node for node in _executed_nodes(df) if node.nodeName() == "Exchange"):
        fields = node.schema().fields()
        columns = {field.name() for field in fields}
        types = {field.dataType().simpleString() for field in fields}
        exchanges.append(
            Exchange(
                columns, types, node.metrics().apply("shuffleRecordsWritten").value()
            )
        )
    return exchanges


def collect_broadcast_columns(df: DataFrame) -> list[set[str]]:
    """Run the query and return the column names of each broadcast table."""
    nodes = (
        node for node in _executed_nodes(df) if node.nodeName() == "BroadcastExchange"
    )
    return [set(node.schema().fieldNames()) for node in nodes]


def collect_scan_metrics(df: DataFrame, path_substring: str) -> Scan:
    """Run the query and sum the files and rows read by Parquet scans whose root paths contain `path_substring`."""
    scans = (
        node
        for node in _executed_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    metrics = [
        scan.metrics()
        for scan in scans
        if path_substring in scan.relation().location().rootPaths().toString()
    ]
    return Scan(
        *(
            sum(m.apply(name).value() for m in metrics)
            for name in ("numFiles", "numOutputRows")
        )
    )
