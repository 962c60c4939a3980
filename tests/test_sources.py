"""CSV and JSON files round-trip losslessly, and scratch tables are stored in the shared directory."""

import random
from pathlib import Path

import pytest

from docketry.sources import files
from docketry.sources.csv_contents import scan_csv_files
from docketry.sources.loose_csv import read_csv_files
from docketry.sources.storage import Scratch
from tests.support import assert_same_rows

HEADERS = {"a": "甲", "b": "b", "c": "丙 c"}


@pytest.fixture
def hostile_rows():
    """Generate synthetic rows containing characters that CSV and JSON treat specially."""
    rng = random.Random(0)
    tokens = [
        *'a"",,\n\r\\ \t#\'😀\0',
        "\r\n",
        "NULL",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}",
    ]
    return [
        {column: "".join(rng.choices(tokens, k=rng.randrange(5))) for column in HEADERS}
        for _ in range(5000)
    ]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path, hostile_rows):
    path = f"{tmp_path}/csv"
    files.write_csv(spark.createDataFrame(hostile_rows), path, HEADERS)
    assert_same_rows(files.read_text_csv(spark, path, HEADERS), hostile_rows)
    assert_same_rows(
        scan_csv_files(spark.read.text(path, wholetext=True).toDF("content"), HEADERS),
        hostile_rows,
    )
    assert_same_rows(read_csv_files(spark, path, HEADERS), hostile_rows)


def test_json_round_trip_preserves_special_characters(spark, tmp_path, hostile_rows):
    files.write_json(spark.createDataFrame(hostile_rows), f"{tmp_path}/json", HEADERS)
    assert_same_rows(
        files.read_text_json(spark, f"{tmp_path}/json", HEADERS), hostile_rows
    )


def test_scratch_tables_use_configured_directory_and_are_deleted_on_exit(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    with Scratch(spark) as scratch:
        paths = [
            Path(uri.removeprefix("file://"))
            for uri in scratch.table(spark.range(3)).inputFiles()
        ]
        assert paths and all(
            path.exists() and path.is_relative_to(shared_dir.removeprefix("file:"))
            for path in paths
        )
    assert not any(path.exists() for path in paths)
