"""Tests for the lifecycle and cleanup of scratch tables."""

from __future__ import annotations

import pytest

from tripleloom import files
from tripleloom.workspace import (
    materialize,
    materialize_all,
    scratch_tables,
    write_table,
)


def test_context_deletes_only_its_own_scratch_tables(spark, tmp_path):
    df = spark.range(3)
    existing_df = materialize(df, "earlier")
    with scratch_tables(spark):
        scoped_tables = [
            materialize(df, "own"),
            *materialize_all(df, df, label="in-threads"),
        ]
        paths = [path for table in scoped_tables for path in table.inputFiles()]
        published_df = write_table(scoped_tables[0], f"{tmp_path}/published")
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert existing_df.count() == published_df.count() == 3


def test_context_deletes_scratch_tables_on_error(spark):
    with pytest.raises(OSError), scratch_tables(spark):
        paths = materialize(spark.range(3), "own").inputFiles()
        raise OSError("made up for the test")
    assert paths and not any(files.exists(spark, path) for path in paths)
