"""Shared fixtures for the Spark session and the sample data folders."""

import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables, write_tables
from tests.support import configured, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("workspace"))


@pytest.fixture(scope="session")
def small_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles span multiple partitions, as large ones do."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def small_arrow_batches(spark):
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        yield
