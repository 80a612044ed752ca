"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from followtrail.operators.skew import HOT_GROUP_SETTING
from followtrail.session import build_session, settings
from followtrail.sources.store import Store
from followtrail.sources.tables import INPUT_TABLES
from tests.odd_tables import write_edge_case_tables
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with task retries and a DST time zone that must not affect results."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    """Return the directory of a sample dataset that runs quickly but covers every kind of row."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write small tables of edge-case rows and return their directory."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return directory


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Write empty input tables and return their directory."""
    directory = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_rows(directory / f"{table.name}.parquet", table, [])
    return directory


@pytest.fixture
def split_groups(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables: disable auto-broadcast and treat groups of over two rows as skewed."""
    overrides = {
        HOT_GROUP_SETTING: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_layout(request: pytest.FixtureRequest) -> None:
    """Run a test with and without forced skew handling."""
    if request.param == "split groups":
        request.getfixturevalue("split_groups")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> Path:
    """Run a test on the sample tables, and on the edge-case tables with forced skew handling."""
    if request.param == "odd_dir":
        request.getfixturevalue("split_groups")
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Create an empty store."""
    return Store(spark, str(tmp_path / "store"))
