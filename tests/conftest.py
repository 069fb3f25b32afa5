"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastegrid.session import start_session
from tastegrid.sources.schemas import TABLE_SCHEMAS
from tests.tables import build_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Execution costs are read from stage metrics, and Spark retains only 1,000 stages by default.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with start_session("tastegrid tests", "local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def session_with(spark: SparkSession) -> Callable[[dict], SparkSession]:
    """Return a factory for sessions with config overrides, leaving the shared session unchanged."""

    def create_session(settings: dict) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, str(value))
        return session

    return create_session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample data folder {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a sample dataset large enough to train a model."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty except ``stored_models`` (model names and means)."""
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "stored_models": build_edge_case_tables()["stored_models"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)
