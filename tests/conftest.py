"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_inputs
from tests.builders import InputFolder, nothing_is_small

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    # The tests run thousands of tiny queries, so favor fast compilation over optimized code.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    builder = SparkSession.builder.master("local[*]").config(map=TEST_SPARK_CONF)
    session = builder.config(
        "spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse"))
    ).getOrCreate()
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with nothing_is_small(spark):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(
        InputFolder(tmp_path_factory.mktemp("awkward")), seed=1
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> InputFolder:
    """Return an `InputFolder` with empty inputs for the test to populate."""
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
