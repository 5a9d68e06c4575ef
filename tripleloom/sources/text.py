"""Read UTF-8 text files as one row per line. Large files are split and read in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    shiftleft,
    split_part,
    url_decode,
    when,
)

from tripleloom import files
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import (
    create_empty_table,
    materialize_lookup_table,
    materialize,
    write_table,
)

POSITION_COLUMNS = ("file_path", "split_start", "row_id")
MALFORMED_SCHEMA = "file_path string, first_line bigint, last_line bigint, line_text string, reason string"
_PART_SIZE_BITS = 40


class ParseResult(NamedTuple):
    """The result of parsing RDF text.

    ``triples`` has ``file_path`` and the triple columns. ``broken`` has one row per malformed
    statement: ``file_path``, ``first_line``, ``last_line``, ``line_text``, ``reason``.
    """

    triples: DataFrame
    broken: DataFrame

    def quarantined(self, quarantine_dir: str) -> DataFrame:
        """Write the malformed statements to a table in ``quarantine_dir``; return the triples."""
        write_table(self.broken, quarantine_dir)
        return self.triples


def scan_lines(
    spark: SparkSession, paths: Sequence[str], multipart: bool = False
) -> DataFrame:
    """Read files and directories in one scan, returning ``line_text`` and `POSITION_COLUMNS`.

    Only a line feed ends a line. Row IDs are consecutive within a split, but may change if a later
    scan is planned with different splits, so materialize the rows before calling `number_lines`.

    With ``multipart``, each directory is one logical file written by many tasks: its
    ``part-<number>`` files are ordered like splits, and the directory path is their ``file_path``.
    """
    if not paths:
        return create_empty_table(
            spark,
            "file_path string, split_start bigint, row_id bigint, line_text string",
        )
    patterns = [files.escape_glob(path) for path in paths]
    file_path = _file_path()
    split_start = col("_metadata.file_block_start")
    if multipart:
        part_no = split_part("_metadata.file_name", lit("-"), lit(2)).cast("bigint")
        file_path = left(
            file_path, length(file_path) - length("_metadata.file_name") - 1
        )
        split_start += shiftleft(part_no, _PART_SIZE_BITS)
    return spark.read.text(patterns, lineSep="\n", recursiveFileLookup=True).select(
        file_path.alias("file_path"),
        split_start.alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
        _line_text(),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to the materialized output of `scan_lines`.

    The input may be filtered, as long as it includes the first and last row of each split.
    """
    first_row_id = F.min("row_id")
    last_row_id = F.max("row_id")
    splits = lines.groupBy("file_path", "split_start")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.agg(
        (last_row_id - first_row_id + 1).alias("n_lines"),
        last_row_id.alias("last_row_id"),
    ).select(
        "file_path",
        "split_start",
        (cumulative_lines - col("last_row_id")).alias("shift"),
    )
    return (
        lines.join(
            materialize_lookup_table(offsets, "line-shifts"),
            ["file_path", "split_start"],
        )
        .withColumn("line_no", col("row_id") + col("shift"))
        .drop("split_start", "row_id", "shift")
    )


def read_lines(
    spark: SparkSession, paths: Sequence[str], excluded_files: DataFrame | None = None
) -> DataFrame:
    """Read files and directories into rows of ``file_path``, ``line_no`` and ``line_text``.

    Files whose ``file_path`` is in ``excluded_files`` are filtered out before materialization.
    """
    lines = scan_lines(spark, paths)
    if excluded_files is not None:
        lines = spread_join(lines, excluded_files, "file_path", "left_anti")
    return number_lines(materialize(lines, "lines"))


def stream_lines(
    spark: SparkSession, pattern: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from the files arriving under a path pattern. ``line_no`` is always null."""
    reader = spark.readStream.schema("value string").option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.text(pattern, lineSep="\n", recursiveFileLookup=True).select(
        _file_path(), lit(None).cast("bigint").alias("line_no"), _line_text()
    )


def _file_path() -> Column:
    """Return the decoded input file path, which Spark reports percent-encoded."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri).alias("file_path")


def _line_text() -> Column:
    """Return the line text with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8("value").alias("line_text")
