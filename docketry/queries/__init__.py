"""Predefined queries: each takes a session and a directory of ``<table>.parquet`` tables and returns a DataFrame.

Queries that run a job or a stream write to a new scratch directory; call the job directly to keep its outputs.
The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent check.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "lists",
    "fetch",
    "pages",
    "decisions",
    "cases",
    "statistics",
    "review",
    "streams",
    "models",
)


def catalog(*areas: str) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in the given areas (all by default), keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in areas or AREAS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
