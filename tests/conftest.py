"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from healthfeeds.session import build_session
from healthfeeds.sources.tables import read_table
from healthfeeds.workspace import Workspace
from tests.odd_tables import write_fuzzed_copy
from tests.small_tables import write_small_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
    }
    session = build_session("healthfeeds-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a fuzzed copy of the sample tables, shuffled and with edge-case values."""
    return write_fuzzed_copy(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def built_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_small_tables(tmp_path_factory.mktemp("built"))


@pytest.fixture(params=["built_dir", "sample_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sheets(spark: SparkSession, small_dir: str) -> DataFrame:
    return read_table(spark, small_dir, "control_sheets")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    """Return an empty workspace whose directory name needs escaping."""
    return Workspace(spark, str(tmp_path / "work space [1]"))
