"""Jobs that incrementally refresh the inventory and the parsed table as pages are added, replaced and deleted."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.functions.text import first_matching_rule
from docketry.jobs.common import JobResult
from docketry.operators.markup import CONTAINERS
from docketry.plans.cases import VALUE_COLUMNS
from docketry.plans.pages import (
    HTML_FILES,
    build_inventory,
    is_parsable,
    parse_pages,
    with_digest,
    with_size,
)
from docketry.schema import PREVIEW_COLUMNS, TARGET_TERM, string_columns_ddl
from docketry.sources.batch_log import BatchLog
from docketry.sources.folders import list_files
from docketry.sources.inputs import (
    fingerprint_path,
    read_pages,
    read_provinces,
    reread_pages,
)
from docketry.sources.keyed_table import REMOVED, STORED, KeyedTable
from docketry.sources.manifest import Manifest
from docketry.sources.storage import (
    Scratch,
    read_text_file,
    require_path,
    write_with_metrics,
    write_text_file,
)

# Per-file change kinds. A file is reparsed if its content is unchanged but the settings have changed.
CHANGE_KINDS = ADDED, CHANGED, REPARSED, GONE = (
    "added",
    "changed",
    "reparsed",
    "removed",
)
UNCHANGED = "unchanged"

_PARSED_COLUMNS = (*PREVIEW_COLUMNS, "digest")


def take_inventory(spark: SparkSession, folder: str, output: str) -> JobResult:
    """Inventory a page folder from file metadata alone: sizes, stubs and changes since the last run.

    Each run adds a version to the ``inventory`` manifest in the output folder. A file counts as changed if it is new or
    its size or modification time differs. The result shows whether each file is fully landed and whether it is parsable.
    """
    require_path(spark, folder, "page folder")
    manifest = Manifest(spark, f"{output}/inventory")
    previous_version = manifest.version()
    is_removed = F.col("removed")
    with Scratch(spark) as scratch:
        manifest.record(list_files(spark, folder, recursive=True, scratch=scratch))
    files_df = build_inventory(manifest.files()).select(
        "source_file", "n_bytes", "complete", "parsable"
    )
    totals_df = files_df.agg(
        F.count("*").alias("n_files"), F.count_if(~F.col("complete")).alias("n_stubs")
    )
    change_counts_df = manifest.changes(previous_version).agg(
        F.count_if(~is_removed).alias("n_changed"),
        F.count_if(is_removed).alias("n_gone"),
    )
    return JobResult(
        files_df, totals_df.first().asDict() | change_counts_df.first().asDict()
    )


def get_parsed_pages_table(spark: SparkSession, state: str) -> KeyedTable:
    """Return the table of preview rows maintained by ``refresh_pages``, which includes each page's ``digest``."""
    return KeyedTable(
        spark,
        f"{state}/parsed",
        ["source_file"],
        StructType.fromDDL(string_columns_ddl(*_PARSED_COLUMNS)),
    )


def get_change_log(spark: SparkSession, state: str) -> BatchLog:
    """Return the log of each run's files with their ``change_kind``, ``changed_fields`` and new values."""
    schema_ddl = string_columns_ddl("change_kind", "changed_fields", *_PARSED_COLUMNS)
    return BatchLog(spark, f"{state}/changes", StructType.fromDDL(schema_ddl))


def _detect_changes(files_df: DataFrame, reparse: bool) -> DataFrame:
    """Compare manifest rows with stored rows and return those to process. Timestamp or location changes are ignored."""
    is_stored = F.isnotnull(STORED)
    rules = [
        (F.col("removed"), F.when(is_stored, GONE)),
        (~is_stored, ADDED),
        (~F.col("digest").eqNullSafe(F.col(STORED)["digest"]), CHANGED),
    ]
    change_kind = first_matching_rule(rules, REPARSED if reparse else None)
    return files_df.withColumn("change_kind", change_kind).dropna(subset="change_kind")


def _with_changed_fields(df: DataFrame) -> DataFrame:
    changed_fields = (
        F.when(F.col(name) != F.col(STORED)[name], name) for name in VALUE_COLUMNS
    )
    was_parsed_before = F.col("change_kind").isin(CHANGED, REPARSED)
    return df.withColumn(
        "changed_fields", F.when(was_parsed_before, F.concat_ws(",", *changed_fields))
    )


def _apply_last_run(change_log: BatchLog, table: KeyedTable) -> None:
    """The log is written ahead of the table, so this also completes a run that stopped between the two."""
    if (run_version := change_log.version()) != table.version():
        table.upsert(
            change_log.batches([run_version]).withColumn(
                REMOVED, F.col("change_kind") == GONE
            ),
            run_version,
        )


def refresh_pages(
    spark: SparkSession,
    pages: str,
    state: str,
    *,
    afresh: bool = False,
    pattern: str = HTML_FILES,
    containers: Sequence[str] = CONTAINERS,
    provinces: str | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Incrementally refresh the parsed table from a page folder, table or store, parsing only new and changed pages.

    Pages are compared by content digest, so edits that preserve size and timestamp are detected, and timestamp-only
    changes are ignored. The state folder holds the file ``manifest``, the ``parsed`` table, from which removed files are
    deleted, and the ``changes`` log. Changed settings or ``afresh`` trigger a full reparse. An interrupted run leaves
    the previous table readable, and the next run resumes its work.

    The result has a row for every existing or newly removed file, with its ``change_kind`` and, if it was parsed
    again, its ``changed_fields``.
    """
    manifest = Manifest(spark, f"{state}/manifest")
    table = get_parsed_pages_table(spark, state)
    change_log = get_change_log(spark, state)
    pages_df = read_pages(spark, pages, for_parsing=True).where(
        is_parsable(F.col("source_file"), pattern)
    )
    _apply_last_run(change_log, table)
    previous_version = table.version()
    settings_path = f"{state}/settings.json"
    settings = json.dumps(
        [list(containers), term, provinces and fingerprint_path(spark, provinces)]
    )
    if reparse := afresh or settings != read_text_file(spark, settings_path):
        write_text_file(spark, settings_path, "")

    run_version = manifest.record(
        with_digest(with_size(pages_df)).withColumnRenamed("landed_at", "modified_at")
    )
    with Scratch(spark) as scratch:
        pending_df = _detect_changes(
            table.with_stored(
                manifest.changes(None if reparse else previous_version), scratch
            ),
            reparse,
        )
        if not reparse:
            pending_df, pending_metrics = write_with_metrics(
                pending_df, scratch.path(), n_due=F.count("*")
            )
            pages_df = reread_pages(
                spark,
                pages,
                pending_df.where(~F.col("removed")),
                pending_metrics["n_due"],
            )
        contents_df = pages_df.select("source_file", "content")
        parsed_df = parse_pages(
            contents_df, read_provinces(spark, provinces), term, containers, pattern
        )
        changes_df = change_log.append(
            _with_changed_fields(pending_df.join(parsed_df, "source_file", "left")),
            run_version,
        )
    _apply_last_run(change_log, table)
    write_text_file(spark, settings_path, settings)

    change_kind = F.col("change_kind")
    metrics = (
        changes_df.agg(
            *(
                F.count_if(change_kind == kind).alias(f"n_{kind}")
                for kind in CHANGE_KINDS
            )
        )
        .first()
        .asDict()
    )
    unchanged_df = (
        table.read()
        .join(changes_df, "source_file", "left_anti")
        .withColumn("change_kind", F.lit(UNCHANGED))
    )
    all_files_df = changes_df.unionByName(unchanged_df, allowMissingColumns=True)
    return JobResult(
        all_files_df.select(
            "source_file", change_kind, *VALUE_COLUMNS, "changed_fields"
        ),
        metrics,
    )
