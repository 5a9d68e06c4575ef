"""Queries about the store's releases, manifests and build runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.catalog import manifests, releases, runs
from tripleloom.catalog.store import TableStore
from tripleloom.sinks.rdf import ntriples_line
from tripleloom.sinks.text import write_lines, read_output_lines
from tripleloom.sources.ntriples import parse_lines
from tripleloom.sources.tables import read_table
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release of each database. For one database, use `Store.resolve_release`."""
    return releases.newest_releases(read_table(spark, data_dir, "store_entries"))


def list_release_files(
    spark: SparkSession, data_dir: str, pattern: str = ".*[.]ttl([.]gz)?"
) -> DataFrame:
    """List the entries in each database's latest release whose path fully matches ``pattern``."""
    return releases.list_latest_release_files(
        read_table(spark, data_dir, "store_entries"), pattern
    )


def manifest_files(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return the local paths of the key files and type files listed in each release's manifest."""
    manifest_entries = _get_all_listed_files(
        TableStore(spark, data_dir, vocabulary=vocabulary)
    )
    return manifests.count_urls_per_file(
        manifests.filter_build_inputs(manifest_entries)
    )


def audit_manifest(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Reconcile each manifest with the store to find missing, empty and unlisted dumps."""
    store = TableStore(spark, data_dir, vocabulary=vocabulary)
    return manifests.audit_dumps(_get_all_listed_files(store), store.listing)


def audit_key_dumps(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Count the links in each listed key file to find outdated, redundant or malformed files."""
    store = TableStore(spark, data_dir, vocabulary=vocabulary)
    build_inputs = manifests.filter_build_inputs(_get_all_listed_files(store))
    key_files = build_inputs.filter(col("dataset") == manifests.KEY_DATASET)
    return manifests.summarize_key_dumps(
        key_files, store.read_listed(key_files), vocabulary
    )


def write_run_provenance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write the provenance of every build run as RDF, then read back and return the triples."""
    output = output or make_unique_path(spark, "provenance")
    triples = runs.build_provenance_triples(
        read_table(spark, data_dir, "build_runs"), vocabulary
    )
    write_lines(triples, ntriples_line(), f"{output}/runs.nt")
    written_triples = parse_lines(read_output_lines(spark, f"{output}/runs.nt"))
    return written_triples.select("s", "p", "o", "o_kind", "o_datatype")


def provenance_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the lineage of each built release to all of its upstream releases."""
    return runs.compute_lineage(read_table(spark, data_dir, "build_runs"))


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest releases that were built from inputs which have since been superseded."""
    listing = read_table(spark, data_dir, "store_entries")
    return runs.find_stale_inputs(read_table(spark, data_dir, "build_runs"), listing)


def _get_all_listed_files(store: TableStore) -> DataFrame:
    return store.listed_files(store.read_all_manifests())
