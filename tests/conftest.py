"""Shared fixtures for the Spark session and source data directories."""

import os

import pytest

from hearthline.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_tables


def sample_source(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Force large-table code paths on small inputs: hot keys, no broadcast joins and no partition coalescing."""
    overrides = {
        "spark.hearthline.rowsPerSlice": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def small_source():
    return sample_source("sf0.001")


@pytest.fixture(scope="session")
def medium_source():
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def large_source():
    return sample_source("sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["medium_source", "awkward_source"])
def any_source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
