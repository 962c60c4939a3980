"""Orchestrate the pipeline from scraped rows or lists to reports. Each stage reads the previous stage's output."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.errors import InvalidConfigError, MissingInputError
from docketry.jobs.analysis import analyze_cases
from docketry.jobs.common import JobResult
from docketry.jobs.export import export_cases
from docketry.jobs.fetch import land_pages, get_page_store
from docketry.jobs.lists import consolidate_lists
from docketry.jobs.parse import parse_pages
from docketry.plans.pages import HTML_FILES
from docketry.schema import FIELDS, EXTRA_HEADERS, SEARCH_PAGE, TARGET_TERM, headers
from docketry.sources.files import read_csv
from docketry.sources.inputs import fingerprint_path
from docketry.sources.storage import (
    exists,
    is_committed,
    read_text_file,
    write_text_file,
)

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their main output paths.
STAGES = {
    "lists": "lists/entries",
    "fetch": "fetch/outcomes",
    "parse": "preview_csv",
    "export": "cases",
    "analysis": "reports/overview",
}

# Settings that hold a stage's input paths.
_INPUTS = ("listing_rows", "crawl_runs", "lists", "responses", "pages", "provinces")


@dataclass(frozen=True)
class Workspace:
    """A directory that stores stage outputs and tracks which stages have completed."""

    spark: SparkSession
    path: str
    term: str = TARGET_TERM

    def progress(self) -> dict[str, dict]:
        """Return the settings and metrics of each completed stage whose output still exists."""
        try:
            saved_progress = json.loads(
                read_text_file(self.spark, f"{self.path}/progress.json")
            )
        except ValueError:
            # The progress file is missing or truncated. Every stage is safe to rerun.
            return {}
        return {
            stage: record
            for stage, record in saved_progress.items()
            if self.has_output(stage)
        }

    def save_progress(self, progress: dict[str, dict]) -> None:
        """Overwrite the progress file with the given completed stages."""
        write_text_file(
            self.spark, f"{self.path}/progress.json", json.dumps(progress, indent=2)
        )

    def has_output(self, stage: str) -> bool:
        """Return whether the stage's main output has been committed."""
        return is_committed(self.spark, f"{self.path}/{STAGES[stage]}")

    def output_of(self, stage: str) -> DataFrame:
        """Read a completed stage's main table: entries, outcomes, preview, cases or the reports overview."""
        path = f"{self.path}/{STAGES[stage]}"
        if stage in ("parse", "export"):
            renames = {
                header: name
                for name, header in headers(
                    (*FIELDS, *EXTRA_HEADERS), self.term
                ).items()
            }
            return read_csv(self.spark, path).withColumnsRenamed(renames)
        return self.spark.read.parquet(path)

    def cases_with_origin(self) -> DataFrame:
        """Return the case table with a ``fetched`` flag for files landed by this workspace's fetch stage."""
        stored_pages = get_page_store(self.spark, f"{self.path}/fetch").read()
        origins = stored_pages.select(
            "source_file", F.col("response_id").isNotNull().alias("fetched")
        )
        cases = self.output_of("export").drop("exported_at")
        return cases.join(origins, "source_file").select(*cases.columns, "fetched")

    def settings_of(self, job: partial) -> dict[str, str]:
        """Return a stage's options and the fingerprints of its external inputs, for change detection."""
        settings = {
            name: str(value)
            for name, value in job.keywords.items()
            if value is not None and name != "afresh"
        }
        internal_paths = None, f"{self.path}/lists/lists", f"{self.path}/fetch/pages"
        external_inputs = [
            name for name in _INPUTS if settings.get(name) not in internal_paths
        ]
        return settings | {
            f"state of {name}": fingerprint_path(self.spark, settings[name])
            for name in external_inputs
        }

    def run(self, jobs: dict[str, partial], redo: str | None) -> dict[str, dict]:
        """Run the ``redo`` stage, any incomplete or stale stages, and everything downstream. Return their metrics."""
        progress, metrics, order = self.progress(), {}, list(STAGES)
        for stage, job in jobs.items():
            settings = self.settings_of(job)
            if stage != redo and stage in progress:
                if settings == progress[stage]["settings"]:
                    continue
                changed = sorted(
                    {
                        name
                        for name, _ in settings.items()
                        ^ progress[stage]["settings"].items()
                    }
                )
                log.info(
                    "Redoing the %s stage, as these have changed: %s",
                    stage,
                    ", ".join(changed),
                )
            progress = {
                name: record
                for name, record in progress.items()
                if order.index(name) < order.index(stage)
            }
            self.save_progress(progress)
            result = job(self.spark)
            metrics[stage] = result.figures
            progress[stage] = {
                "settings": settings,
                "figures": result.figures,
                "failed": result.failed,
            }
            self.save_progress(progress)
        return metrics


def run_stages(
    spark: SparkSession,
    workspace: str,
    *,
    pages: str | None = None,
    listing_rows: str | None = None,
    crawl_runs: str | None = None,
    lists: str | None = None,
    responses: str | None = None,
    provinces: str | None = None,
    start: str | None = None,
    stop: str = "analysis",
    per_crawl: bool = False,
    tries: int = 3,
    base_url: str = SEARCH_PAGE,
    max_items: int | None = None,
    skip_existing: bool = True,
    pattern: str = HTML_FILES,
    keep_snippet: bool = False,
    sort_by_file: bool = True,
    run_time: datetime | None = None,
    term: str = TARGET_TERM,
) -> JobResult:
    """Run the lists, fetch, parse, export and analysis stages in a workspace directory, up to and including ``stop``.

    A run starts from scraped ``listing_rows`` if given, otherwise from ``lists``, otherwise by parsing ``pages``. A
    completed stage is reused only if its settings and inputs are unchanged, so a run resumes where it stopped. Parsing
    is incremental: only new and modified pages are processed. ``start`` forces a full rerun of that stage and all
    downstream stages, and reuses upstream outputs as is. ``per_crawl`` produces separate cases and reports per list.
    """
    ws = Workspace(spark, workspace, term)
    order = list(STAGES)
    if stop not in order or start not in (None, *order[: order.index(stop) + 1]):
        raise InvalidConfigError(
            f"start and stop must be among {', '.join(order)}, in that order."
        )
    lists_dir, fetch_dir, preview_dir, cases_dir = (
        f"{workspace}/{name}" for name in ("lists", "fetch", "preview_csv", "cases")
    )
    include_lists = (
        bool(listing_rows)
        or "lists" in (start, stop)
        or not lists
        and ws.has_output("lists")
    )
    include_fetch = (
        include_lists
        or bool(lists)
        or "fetch" in (start, stop)
        or exists(spark, fetch_dir)
    )
    if per_crawl and not include_fetch or include_lists and lists:
        raise InvalidConfigError(
            "Give either listing_rows or lists; per_crawl needs one of them."
        )
    jobs = {
        "lists": partial(
            _consolidate,
            listing_rows=listing_rows,
            crawl_runs=crawl_runs,
            output=lists_dir,
        ),
        "fetch": partial(
            _fetch,
            lists=f"{lists_dir}/lists" if include_lists else lists,
            responses=responses,
            pages=pages,
            output=fetch_dir,
            tries=tries,
            base_url=base_url,
            max_items=max_items,
            skip_existing=skip_existing,
            # Responses were recorded under the ids of other lists, not those generated in this workspace.
            across_lists=include_lists,
            mirror_pages=True,
        ),
        "parse": partial(
            _parse,
            pages=get_page_store(spark, fetch_dir).path if include_fetch else pages,
            workspace=workspace,
            afresh=start in order[: order.index("parse") + 1],
            pattern=pattern,
            provinces=provinces,
            term=term,
        ),
        "export": partial(
            export_cases,
            preview=preview_dir,
            output=cases_dir,
            outcomes=f"{fetch_dir}/outcomes" if per_crawl else None,
            run_time=run_time,
            keep_snippet=keep_snippet,
            keep_file_names=True,
            sort_by_file=sort_by_file,
            term=term,
        ),
        "analysis": partial(
            analyze_cases,
            cases=cases_dir,
            output=f"{workspace}/reports",
            per_crawl=per_crawl,
            number_bars=True,
            term=term,
        ),
    }
    stages = order[2 - include_fetch - include_lists : order.index(stop) + 1]
    progress = ws.progress()
    inputs_omitted = {
        "lists": not listing_rows,
        "fetch": not (listing_rows or lists or responses or pages),
    }
    skipped_stages = [
        stage for stage in stages if inputs_omitted.get(stage) and stage in progress
    ]
    if start:
        skipped_stages = stages[: stages.index(start)]
    if skipped_stages and skipped_stages[-1] not in progress:
        raise MissingInputError(
            f"The {start} stage has no input in {workspace}: run the {skipped_stages[-1]} stage first."
        )

    metrics = ws.run(
        {stage: jobs[stage] for stage in stages if stage not in skipped_stages},
        redo=start,
    )
    failed = any(record["failed"] for record in ws.progress().values())
    return JobResult(
        ws.output_of(stop), dict.fromkeys(stages, "reused") | metrics, failed
    )


def _consolidate(spark: SparkSession, listing_rows: str | None, **options) -> JobResult:
    if not listing_rows:
        raise MissingInputError("The lists stage needs the scraped listing_rows.")
    return consolidate_lists(spark, listing_rows, **options)


def _fetch(
    spark: SparkSession, lists: str | None, responses: str | None, **options
) -> JobResult:
    if not (lists and responses and exists(spark, lists)):
        raise MissingInputError(
            "The fetch stage needs list files and their responses: run the list job first."
        )
    return land_pages(spark, lists, responses, **options)


def _parse(
    spark: SparkSession, pages: str | None, workspace: str, **options
) -> JobResult:
    if not (pages and exists(spark, pages)):
        raise MissingInputError(
            "The parse stage has no pages: run the fetch stage first, or name pages saved by hand."
        )
    outputs = f"{workspace}/preview_csv", f"{workspace}/preview_json"
    return parse_pages(
        spark, pages, *outputs, state=f"{workspace}/parse_state", **options
    )
