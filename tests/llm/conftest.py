"""Disable automatic broadcast joins so that small test tables use the same join strategies as large ones."""

import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def without_automatic_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        yield
