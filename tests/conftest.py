"""Shared pytest fixtures for the Spark session and test datasets."""

import os
import uuid
from functools import partial
from pathlib import Path

import pytest

from airtally.session import build_session
from airtally.sinks.jdbc import Database
from tests.awkward import write_edge_case_dataset
from tests.builders import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Path to a dataset with two weeks of realistic logs."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Path to a small dataset with many ties, boundary values, hot keys and malformed values."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), provinces=[])


@pytest.fixture
def data_folder(tmp_path):
    """Factory that writes a data directory from the given rows."""
    return partial(write_data_folder, tmp_path / "data")


@pytest.fixture
def database():
    """An empty in-memory Derby database embedded in the Spark JVM; it opens no port."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=1)
