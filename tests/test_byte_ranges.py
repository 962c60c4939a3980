"""Test that CSV and JSON parsing is independent of byte range splits. Data is synthetic and deliberately malformed."""

import csv
import gzip
import io
import json
import random
from contextlib import suppress

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from docketry.jobs import lists
from docketry.plans.worklist import parse_list_entries
from docketry.sources import byte_ranges, loose_csv
from docketry.sources.inputs import read_lists
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_exchanges,
    read_rows,
    collect_rows,
    settings,
)

HEADERS = {"a": "甲", "b": 'b\n"', "c": "c"}
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "x",
    " ",
    "案",
    "😀",
    "\\",
    '5" disk',
]


def override_range_bytes(spark, range_bytes: int):
    return settings(spark, {"spark.docketry.rangeBytes": str(range_bytes)})


def reference_records(text: str) -> list[list[str]]:
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
            ),
        )
    )


def reference_rows(text: str) -> list[dict]:
    header, *records = reference_records(text) or [[]]
    rows = (dict(zip(header, record + [""] * len(header))) for record in records)
    return [
        {name: row.get(csv_column) for name, csv_column in HEADERS.items()}
        for row in rows
    ]


@examples(deadline=None, max_examples=400)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 12),
)
def test_every_record_belongs_to_exactly_one_range(tmp_path_factory, text, size):
    path = tmp_path_factory.getbasetemp() / "drawn.csv"
    content = text.encode()
    records = []
    path.write_bytes(content)
    for start in range(0, len(content), size):
        boundary = next(
            offset
            for offset in range(start, len(content) + 2)
            if content[offset - 1 : offset] != b'"'
        )
        _, state = loose_csv.CSV_SYNTAX.scan(
            b"\n" + content[:boundary], byte_ranges.ScanState()
        )
        byte_range = {
            "file_path": str(path),
            "first_byte": 0,
            "start": start,
            "stop": start + size,
        }
        byte_range |= {"is_last": start + size >= len(content)} | state._asdict()
        for chunk, _ in byte_ranges.read_range_records(
            fs.LocalFileSystem(), byte_range, loose_csv.CSV_SYNTAX
        ):
            records += reference_records(chunk.decode())
    assert records == reference_records(text)


@examples(deadline=None, max_examples=2000)
@given(
    st.lists(st.sampled_from([*CSV_FRAGMENTS, "NULL", "\0"]), max_size=12).map("".join)
)
def test_arrow_parser_matches_reference_on_accepted_input(text):
    with suppress(pa.ArrowInvalid):
        columns = loose_csv._parse_columns(f"a,b\nc,{text}".encode(), [1, 2])
        assert list(
            map(list, zip(*(column.to_pylist() for column in columns)))
        ) == reference_records(f"a,b\nc,{text}")


@pytest.mark.parametrize("size", [1, 7, 100, 1 << 20])
def test_csv_rows_match_reference_for_any_range_size(spark, tmp_path, size):
    rng = random.Random(size)
    headers = [
        '甲,"b\n""",c\n',
        '\N{BYTE ORDER MARK}"b\n""",other,甲\r\n',
        "\r\n\n" * 2000 + "c\r",
    ]
    texts = [
        rng.choice(headers) + "".join(rng.choices(CSV_FRAGMENTS, k=150))
        for _ in range(12)
    ]
    texts += ["", "\n", "甲", "甲\n", 'c\n"' + '""' * 50 + "\n," * 90 + '"\nlast']
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(texts[0].encode()))
    (tmp_path / "bad bytes.csv").write_bytes(b"c\na\xffb")

    expected = [
        row
        for text in (*texts, texts[0], "c\na\N{REPLACEMENT CHARACTER}b")
        for row in reference_rows(text)
    ]
    with override_range_bytes(spark, size):
        assert_same_rows(
            loose_csv.read_csv_files(spark, str(tmp_path), HEADERS), expected
        )


def test_multiline_csv_is_read_in_parallel_without_shuffling_records(spark, tmp_path):
    (tmp_path / "cases.csv").write_text(
        "c,甲\n" + "".join(f'{n},"甲\n{n},""乙""\n"\n' for n in range(4000)), "utf-8"
    )
    with override_range_bytes(spark, 2000):
        df = loose_csv.read_csv_files(spark, f"{tmp_path}/cases.csv", HEADERS)
    assert dict(df.select("c", "a").collect()) == {
        str(n): f'甲\n{n},"乙"\n' for n in range(4000)
    }
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 800
    assert max(exchange.n_rows for exchange in collect_exchanges(df)) < 100


@pytest.mark.parametrize("size", [1, 5, 300])
def test_json_entries_and_verdicts_match_whole_file_parsing(
    spark, awkward_dir, tmp_path, size
):
    edge_cases = [
        {"链接": text} for text in ("\\", '\\"', '"],[{', "\\" * 9 + '",', "😀,")
    ] + [[1, [2, {}]], "],", None]
    contents = [
        json.dumps(edge_cases, ensure_ascii=False),
        json.dumps({"a": edge_cases, "b": 1}),
        " " * 400 + "[ ]",
    ]
    contents += [
        "[1,,2]",
        "[,1]",
        "[1, ]",
        '{"a":1,}',
        "[1,2][3,4]",
        "[1,2}",
        "7 [1,2]",
        '"a,b"',
        '[{},"a":1]',
    ]
    contents += [contents[0][:length] for length in range(1, len(contents[0]), 9)]
    contents += [
        file["content"]
        for file in read_rows(awkward_dir, "list_files")
        if file["content"] is not None
    ]
    contents = [text for text in contents if len(text) < 500 * size]
    files = [
        {"list_id": n, "content": text} for n, text in enumerate(contents, start=1)
    ]
    (tmp_path / "lists").mkdir()
    for file in files:
        (tmp_path / f"lists/{file['list_id']:03}.json").write_bytes(
            file["content"].encode()
        )
    (tmp_path / "lists/packed.json.gz").write_bytes(gzip.compress(contents[0].encode()))
    files.append({"list_id": len(files) + 1, "content": contents[0]})

    with override_range_bytes(spark, size):
        entries = collect_rows(
            parse_list_entries(read_lists(spark, f"{tmp_path}/lists")).drop(
                "written_at"
            )
        )
        verdicts_df = lists.check_lists(
            spark, f"{tmp_path}/lists", f"{tmp_path}/checked"
        ).rows
    assert_same_rows(
        entries,
        brute_force.select_columns(
            brute_force.list_entries(files), " ".join(entries[0])
        ),
    )
    validations = (
        (file["list_id"], *brute_force.validate_list_file(file["content"]))
        for file in files
    )
    expected = [
        (n, verdict, len(elements) if verdict == "ok" else None)
        for n, verdict, elements in validations
    ]
    assert (
        sorted(verdicts_df.select("list_id", "verdict", "n_elements").collect())
        == expected
    )


def test_large_json_array_is_chunked_and_yields_no_entries_if_truncated(
    spark, tmp_path
):
    text = json.dumps(
        [
            {"链接": f"/{n}", "列表标题": "甲, [乙]" * 9} if n % 7 else n
            for n in range(1, 9001)
        ],
        indent=2,
    )
    (tmp_path / "a.json").write_text(text)
    (tmp_path / "b.json").write_text(text[:-1])
    with override_range_bytes(spark, 200_000):
        chunks_df = read_lists(spark, str(tmp_path))
    assert (
        len(text) > 1_000_000
        and chunks_df.agg(F.max(F.length("content"))).first()[0] < 40_000
    )
    assert not any(
        "content" in exchange.columns for exchange in collect_exchanges(chunks_df)
    )
    entries_df = parse_list_entries(chunks_df).select("list_id", "list_index", "link")
    assert sorted(entries_df.collect()) == [
        (1, n, f"/{n}") for n in range(1, 9001) if n % 7
    ]
