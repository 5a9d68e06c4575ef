"""Schemas and readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom import files
from tripleloom.functions.terms import TRIPLE_SCHEMA
from tripleloom.workspace import read_parquet

LINE_SCHEMA = "file_path string, line_no bigint, line_text string"

SCHEMAS = {
    "mention_triples": f"{TRIPLE_SCHEMA}, release_name string, harvested_at timestamp",
    "key_triples": f"{TRIPLE_SCHEMA}, source_file string",
    "reference_triples": TRIPLE_SCHEMA,
    "mention_lines": LINE_SCHEMA,
    "turtle_lines": LINE_SCHEMA,
    "inbox_lines": LINE_SCHEMA,
    "lookup_attempts": (
        "attempt_id bigint, inchikey string, requested_at timestamp, logged_at timestamp, "
        "latency_ms int, http_status int, error_text string, body string"
    ),
    "class_terms": (
        "chemont_id string, class_name string, is_a array<string>, is_obsolete boolean, "
        "replaced_by string"
    ),
    "store_entries": "entry_path string, is_dir boolean, size_bytes bigint, modified_at timestamp",
    "build_runs": (
        "run_id bigint, category string, db_name string, release_name string, run_note string, "
        "started_at timestamp, ended_at timestamp, input_paths array<string>, "
        "output_paths array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_parquet(spark, SCHEMAS[name], f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, name: str, bytes_per_batch: int = 64 * 1024**3
) -> DataFrame:
    """Stream the Parquet files arriving under ``input_dir``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(files.escape_glob(input_dir), recursiveFileLookup=True)
