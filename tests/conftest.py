"""Spark session and dataset fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadbeat.session import build_session
from tests.made_up import make_edge_case_tables, make_sparse_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session in a daylight saving time zone, to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # On tables this small the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_cluster(spark: SparkSession) -> SparkSession:
    """A session that mimics large-scale plans by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the smallest supplied dataset."""
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to a supplied dataset with enough sites for models and graphs."""
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the largest supplied dataset."""
    return _test_data_path("sf0.1")


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to synthetic tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to synthetic tables filled with nulls."""
    return write_tables(tmp_path_factory.mktemp("hollow"), **make_sparse_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to tables with no rows."""
    return write_tables(tmp_path_factory.mktemp("empty"))
