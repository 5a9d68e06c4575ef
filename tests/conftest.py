"""Shared pytest fixtures."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle

from tests import support
from tests.odd_tables import generate_edge_case_tables
from tripleloom.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with temporary checkpoint and warehouse directories."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    cloudpickle.register_pickle_by_value(support)
    session = get_session(
        "tripleloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the JVM's optimizing (C2) compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a sample dataset large enough for every query to return rows."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with the sample tables registered as views."""
    with support.duckdb_over(data_dir) as connection:
        yield connection


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small edge-case tables: nulls, duplicates, cycles and unusual text."""
    return support.write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
    )
