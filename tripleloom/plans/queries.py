"""Incremental jobs that run against the store archived in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.catalog.layout import Layout
from tripleloom.catalog.store import TableStore
from tripleloom.lookup.fetch import make_replay_service
from tripleloom.plans.deliveries import InboxStore, publish_sequentially
from tripleloom.plans.load import TripleStore
from tripleloom.plans.update import ClassGraphTable
from tripleloom.sources.tables import read_table
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path


def update_to_next_release(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Load the previous releases' class graphs, update them to the latest, and return the diff."""
    store = TableStore(spark, data_dir, vocabulary=vocabulary)
    service = make_replay_service(read_table(spark, data_dir, "lookup_attempts"))
    table = ClassGraphTable(
        spark, output or make_unique_path(spark, "class-graph-table")
    )
    latest, *previous = zip(
        store.newest_releases(store.layout.mentions, 2),
        store.newest_releases(store.layout.manifests, 2),
    )
    if previous and not table.exists():
        table.update(store, service, *previous[0])
    return table.update(store, service, *latest)


def publish_checked_builds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Build from each delivered manifest in order, reject invalid ones, and report what is live."""
    layout = Layout(output_root=output or make_unique_path(spark, "checked-builds"))
    store = InboxStore(spark, data_dir, layout, vocabulary)
    store.delivered.quarantined(
        layout.output_path(layout.work_folder, "manifest_quarantine")
    )
    service = make_replay_service(read_table(spark, data_dir, "lookup_attempts"))
    return publish_sequentially(store, service, store.paths)


def load_triple_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Load all new RDF files into a single triple table and return per-file statistics."""
    store = TripleStore(
        spark, output or make_unique_path(spark, "triple-store"), vocabulary
    )
    tables = {"ntriples": "mention_lines", "turtle": "turtle_lines"}
    store.load(
        {syntax: read_table(spark, data_dir, name) for syntax, name in tables.items()}
    )
    return store.report()
