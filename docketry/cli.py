"""Command-line interface. Each job and stream is a subcommand with arguments derived from its function signature."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from docketry.errors import UsageError
from docketry.jobs import (
    analysis,
    case_table,
    export,
    fetch,
    lists,
    parse,
    refresh,
    search,
    training,
    workflow,
)
from docketry.queries import catalog
from docketry.session import session_builder
from docketry.sources.arrivals import read_table_stream
from docketry.sources.storage import write_table
from docketry.sources.tables import read_table
from docketry.streaming import case_table as case_streams
from docketry.streaming import collection, fetch_monitor

JOBS = (
    search.search_decisions,
    search.build_search_index,
    search.extend_search_index,
    search.withdraw_decisions,
    search.search_keywords,
    lists.consolidate_lists,
    lists.build_master_list,
    lists.check_lists,
    fetch.plan_fetch,
    fetch.land_pages,
    fetch.write_retry_backlog,
    parse.parse_pages,
    refresh.take_inventory,
    refresh.refresh_pages,
    parse.collect_decisions,
    parse.extract_decision_fields,
    parse.build_dispute_table,
    export.export_cases,
    analysis.analyze_cases,
    workflow.run_stages,
    case_table.upsert_cases,
    case_table.write_current_cases,
    case_table.write_case_history,
    case_table.validate_cases,
    case_table.track_growth,
    case_table.write_review_queue,
    case_table.merge_reviews,
    case_table.backfill_cases,
    case_table.release_cases,
    training.train_outcome_model,
    training.train_cause_model,
    training.train_claim_model,
    training.train_trial_days_model,
)

# A stream's DataFrame parameters are named after their tables. The first is the streaming source; the rest are static.
STREAMS = (
    collection.consolidate_lists,
    collection.queue_fetches,
    collection.extract_pages,
    collection.alert_on_keywords,
    case_streams.upsert_cases,
    case_streams.track_win_rates,
    fetch_monitor.track_fetch_health,
    fetch_monitor.detect_failure_bursts,
)

_CONVERTERS = {int: int, date: date.fromisoformat, datetime: datetime.fromisoformat}


def _get_annotation_types(parameter: inspect.Parameter) -> tuple:
    return typing.get_args(parameter.annotation) or (parameter.annotation,)


def _add_command(
    subparsers, name: str, function: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    command = subparsers.add_parser(
        name.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
    )
    command.set_defaults(
        run=lambda spark, **arguments: runner(spark, function, arguments)
    )
    for parameter in inspect.signature(function).parameters.values():
        param_type = _get_annotation_types(parameter)[0]
        option = "--" + parameter.name.replace("_", "-")
        if param_type is SparkSession:
            continue
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name)
        else:
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if param_type is bool
                else {"type": _CONVERTERS.get(param_type)}
            )
            if typing.get_origin(parameter.annotation) is Sequence:
                kwargs["nargs"] = "+"
            help_text = None if parameter.default is None else "default: %(default)s"
            command.add_argument(
                option, default=parameter.default, help=help_text, **kwargs
            )
    return command


def _run_job(spark: SparkSession, job: Callable, arguments: dict) -> int:
    result = job(spark, **arguments)
    print(json.dumps(result.figures, ensure_ascii=False))
    return int(result.failed)


def _run_stream(spark: SparkSession, stream: Callable, arguments: dict) -> int:
    parameters = inspect.signature(stream).parameters
    stream_table, *static_tables = (
        name
        for name in parameters
        if DataFrame in _get_annotation_types(parameters[name])
    )
    path = arguments.pop(stream_table)
    files_per_batch = arguments.pop("files_per_batch")
    arguments |= {
        name: read_table(spark, arguments[name], name)
        for name in static_tables
        if arguments[name]
    }
    if arguments.pop("html_files", False):
        active_stream = collection.extract_saved_pages(spark, path, **arguments)
    else:
        active_stream = stream(
            read_table_stream(spark, path, stream_table, files_per_batch), **arguments
        )
    active_stream.query.awaitTermination()
    return 0


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None, rows: int
) -> int:
    result_df = catalog()[name](spark, data_dir)
    if output:
        write_table(result_df, output)
    else:
        result_df.show(rows, truncate=40)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="docketry", description="Turn collected court decisions into a case table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job.__name__, job, _run_job)
    for stream in STREAMS:
        command = _add_command(
            subparsers, f"stream_{stream.__name__}", stream, _run_stream
        )
        command.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        if stream is collection.extract_pages:
            command.add_argument(
                "--html-files",
                action="store_true",
                help="follow a folder of HTML files, not a table",
            )

    queries = catalog()
    query_parser = subparsers.add_parser(
        "query",
        help="Show or save the result of a ready-made query on a folder of tables.",
        epilog="\n".join(
            f"{name:26} {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=queries, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="write the whole result here as Parquet instead of showing it"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: %(default)s)"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 on a usage error or if the job reports failure."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docketry").setLevel(logging.INFO)
    try:
        return arguments.pop("run")(
            SparkSession.getActiveSession() or session_builder().getOrCreate(),
            **arguments,
        )
    except UsageError as error:
        print(error, file=sys.stderr)
        return 1
