"""Test that directories are listed in parallel and the manifest reports each change once. All files are synthetic."""

import os
import random
import time

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from docketry.jobs.refresh import take_inventory
from docketry.sources import folders
from docketry.sources.batch_log import BatchLog
from docketry.sources.manifest import Manifest
from docketry.streaming.collection import extract_saved_pages
from tests.support import settings


def save(base_dir, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text, "utf-8")


def test_directory_listing_is_complete_and_balanced_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    files = {f"{n}.html": "x" * rng.randrange(3) for n in range(300)} | {
        "_a": "",
        ".b": "b",
        "空 100%[x].html": "c",
    }
    files |= {
        "/".join(rng.choices(["甲", "_乙", "c d"], k=rng.randint(1, 3))) + f"/{n}": ""
        for n in range(60)
    }
    save(tmp_path, files)
    (tmp_path / "empty").mkdir()
    (tmp_path / "loop").symlink_to(tmp_path)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")

    with settings(spark, {"spark.docketry.maxNamesPerTask": "25"}):
        tree_df, top_level_df = (
            folders.list_files(spark, str(tmp_path), recursive)
            for recursive in (True, False)
        )
    assert sorted(tree_df.select("source_file", "n_bytes").collect()) == sorted(
        (n, len(t)) for n, t in files.items()
    )
    assert sorted(row.source_file for row in top_level_df.collect()) == sorted(
        name for name in files if "/" not in name
    )
    files_per_task = [
        row["count"]
        for row in top_level_df.groupBy(F.input_file_name()).count().collect()
    ]
    assert len(files_per_task) >= 6 and max(files_per_task) < 100


def test_remote_store_is_listed_one_directory_at_a_time(tmp_path):
    save(tmp_path, {"pages/_a": "", "pages/old/b": "b"})
    # The listing treats any file system other than LocalFileSystem as remote.
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    entries = folders._list_entries(
        remote_fs, folders._ListingEntry("", "pages", n_shares=1), max_names=1
    )
    assert {(entry.name, entry.n_bytes, entry.n_shares) for entry in entries} == {
        ("_a", 0, None),
        ("old", None, 1),
    }


def test_content_is_null_for_deleted_file_or_non_utf8_name(spark, tmp_path):
    save(tmp_path, {"a.gz": "a", "b": "b", os.fsdecode(b"\xff.html"): "c"})
    files_df = folders.list_files(spark, str(tmp_path))
    (tmp_path / "b").unlink()
    contents_df = folders.with_content(files_df, str(tmp_path)).select(
        "source_file", "content"
    )
    assert dict(contents_df.collect()) == {"a.gz": b"a", "b": None, r"\xff.html": None}


def test_manifest_stores_deltas_and_returns_changes_after_any_version(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    for version, files in enumerate(
        [{"a": "1", "b": "1", "c": None}, {"a": "2", "c": None}, {"a": "2", "b": "3"}]
    ):
        assert (
            manifest.record(
                spark.createDataFrame(
                    files.items(), "source_file string, digest string"
                )
            )
            == version
        )
        assert dict(manifest.files().select("source_file", "digest").collect()) == files

    def collect_changes(after_version):
        return sorted(
            manifest.changes(after_version)
            .select("source_file", "digest", "removed")
            .collect()
        )

    assert collect_changes(0) == [
        ("a", "2", False),
        ("b", "3", False),
        ("c", None, True),
    ]
    assert (
        collect_changes(1) == [("b", "3", False), ("c", None, True)]
        and collect_changes(2) == []
    )


def test_manifest_lists_files_without_reading_compacted_versions(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path), max_versions=2)

    def create_listing_df(**digests):
        return spark.createDataFrame(
            pa.table({"source_file": list(digests), "digest": list(digests.values())})
        )

    for digests in (
        {"a": "1", "b": "1", "c": "1"},
        {"a": "2", "c": "1"},
        {"a": "3", "c": "1"},
    ):
        manifest.record(create_listing_df(**digests))
    for part_file in tmp_path.glob("batch=[01]/part-*"):
        part_file.write_text("spoiled for this test, so that reading it would fail")
    assert dict(manifest.files().select("source_file", "digest").collect()) == {
        "a": "3",
        "c": "1",
    }

    manifest.add_new(create_listing_df(b="9", c="9", d="4"))
    assert [row.source_file for row in manifest.changes(2).collect()] == ["d"]
    assert dict(manifest.changes().select("source_file", "digest").collect()) == dict(
        a="3", b=None, c="1", d="4"
    )


def test_inventory_counts_stubs_and_changes_since_previous_run(spark, tmp_path):
    input_dir = tmp_path / "saved"
    out_dir = f"{tmp_path}/out"
    save(input_dir, {"_a.html": "", "b.html": "x" * 501, "old/c.html": "x" * 500})
    assert take_inventory(spark, str(input_dir), out_dir).figures == dict(
        n_files=3, n_stubs=2, n_changed=3, n_gone=0
    )
    save(input_dir, {"_a.html": "x" * 600})
    (input_dir / "b.html").unlink()
    second_run = take_inventory(spark, str(input_dir), out_dir)
    assert second_run.figures == dict(n_files=2, n_stubs=1, n_changed=1, n_gone=1)
    assert sorted(second_run.rows.collect()) == [
        ("_a.html", 600, True, True),
        ("old/c.html", 500, False, False),
    ]


def test_stream_parses_each_file_once_without_reading_previous_output(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "saved"
    out_dir = tmp_path / "out"
    original_append = BatchLog.append

    def ingest_pages(**claims):
        save(
            input_dir,
            {f"{name}.html": f"<p>诉请{claim}元" for name, claim in claims.items()},
        )
        stream = extract_saved_pages(spark, str(input_dir), str(out_dir))
        stream.query.awaitTermination()
        return stream.query

    def fail_on_table_append(log, df, batch_id):
        if log.path.endswith("/table"):
            raise InterruptedError("stopped in a batch")
        return original_append(log, df, batch_id)

    ingest_pages(a=1, _b=2)
    first_batch = {
        part_file: part_file.read_bytes()
        for part_file in (out_dir / "table").rglob("part-*")
    }
    for part_file in first_batch:
        part_file.write_text("spoiled for this test, so that reading it would fail")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped in a batch"
    ):
        patched.setattr(BatchLog, "append", fail_on_table_append)
        ingest_pages(c=3)
    assert "2" in str(ingest_pages(a=9, d=4).lastProgress.sources[0].endOffset)

    for part_file, content in first_batch.items():
        part_file.write_bytes(content)
    parsed_df = spark.read.parquet(f"{out_dir}/table").select(
        "source_file", "claim_amount"
    )
    assert sorted(parsed_df.collect()) == [
        ("_b.html", "2"),
        ("a.html", "1"),
        ("c.html", "3"),
        ("d.html", "4"),
    ]


def test_running_stream_discovers_new_files(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    stream = extract_saved_pages(
        spark, f"{tmp_path}/saved", f"{tmp_path}/out", interval="1 second"
    )
    try:
        (tmp_path / "saved/late.html").touch()
        deadline = time.monotonic() + 120
        while (
            stream.table.read().isEmpty()
            and stream.query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        assert [row.source_file for row in stream.table.read().collect()] == [
            "late.html"
        ]
    finally:
        stream.query.stop()
