"""Fixtures for the text tables."""

from __future__ import annotations

import duckdb
import pytest

from tests.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def duck(data_dir):
    """Yield a DuckDB connection with the sample text tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        yield connection
