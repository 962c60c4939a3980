"""Shared utilities for batch jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.sources.storage import write_with_metrics


@dataclass(frozen=True)
class JobResult:
    """A job's main output as written, its final metrics, and whether the run failed."""

    rows: DataFrame
    figures: dict
    failed: bool = False


def publish_table(df: DataFrame, path: str) -> JobResult:
    """Overwrite the Parquet table at ``path`` and report its row count."""
    return JobResult(*write_with_metrics(df, path, n_rows=F.count("*")))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that small ones do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
