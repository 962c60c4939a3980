"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from docketry.queries import catalog
from docketry.schema import TABLE_SCHEMAS
from docketry.session import session_builder
from tests.awkward import write_edge_case_tables
from tests.support import collect_rows, settings, write_rows

# Force small tables through the code paths used for large inputs.
LARGE_SCALE_SETTINGS = {
    "spark.docketry.maxGroupRows": "4",
    "spark.docketry.maxInlineTerms": "2",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("docketry-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"),
        seed=int(os.environ.get("AWKWARD_SEED", "1")),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        write_rows(directory, table_name, [])
    return str(directory)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Return the sample or edge-case data directory, enabling the large-scale settings for the edge cases."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the queries for a module's selected tests on the sample, edge-case or empty tables and provide their rows.

    Each test's ``name`` parameter identifies its query. Small queries spend most of their time waiting, so they run
    concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    queries = catalog()
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["results"] == request.param
    ]

    def run_query(name: str) -> list[dict]:
        return collect_rows(queries[name](spark, data_dir))

    with settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "awkward" else {}
    ), ThreadPoolExecutor(5) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield SimpleNamespace(
            data_dir=data_dir, rows=lambda name: futures[name].result()
        )
        pool.shutdown(cancel_futures=True)
