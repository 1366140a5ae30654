"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barsmith.session import get_session
from tests.made_up import make_dirty_tables, write_tables


def _get_data_dir(scale_factor: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(root, scale_factor)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_blocks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small tables still span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Dataset of about sixty tickers with five years of history each."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Dataset with only a few tickers."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small edge-case dataset with many nulls, duplicates, ties and unusual strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
