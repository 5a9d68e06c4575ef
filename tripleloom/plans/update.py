"""Maintain the class graphs as a table that is updated incrementally between releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.catalog.store import Store
from tripleloom.classes.graphs import explode_parent_classes, build_type_triples
from tripleloom.graph.changes import KEPT, REMOVED, diff_rows
from tripleloom.graph.relations import LINK_PREDICATES
from tripleloom.lookup.fetch import Service, TryLog, fetch_new
from tripleloom.operators.joins import spread_join
from tripleloom.plans.extract import extract_pairs
from tripleloom.sinks.commits import CommitLog, KeyedTable
from tripleloom.workspace import materialize, scratch_tables

_COLUMNS = ("graph_name", "s", "o")


class ClassGraphTable:
    """The distinct (graph_name, s, o) rows of both graphs, and their source lookup attempts."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(f"{column} string" for column in _COLUMNS)
        self._table = KeyedTable(spark, f"{folder}/graph", schema, _COLUMNS)
        self._inputs = CommitLog(spark, f"{folder}/inputs")
        self.tries = TryLog(spark, f"{folder}/tries")

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._table.has_version(0)

    def read(self) -> DataFrame:
        """Return the graphs as of the last committed update."""
        return self._table.read()

    def update(
        self,
        store: Store,
        service: Service,
        mention_release: str | None = None,
        key_release: str | None = None,
        link_predicates: Sequence[str] = LINK_PREDICATES,
    ) -> DataFrame:
        """Update the table to the given releases (the latest by default) in a single commit.

        Only keys that no previous update requested are looked up. Returns every row in the old or
        new state with its ``change_kind``: added, removed or kept.
        """
        with scratch_tables(store.spark), self._inputs.commit("inputs") as commit:
            manifest = store.resolve_manifest(key_release)
            pairs = extract_pairs(
                store, commit.folder, mention_release, manifest, link_predicates
            )
        fetch_new(pairs, service, self.tries)
        enriched_pairs = spread_join(pairs, self.tries.answers(), "inchikey")
        new_state = build_type_triples(
            explode_parent_classes(enriched_pairs), store.vocabulary
        ).select(*_COLUMNS)
        changes = materialize(diff_rows(self.read(), new_state), "graph-changes")
        kind = col("change_kind")
        self._table.merge(
            changes.filter(kind != KEPT).withColumn("_deleted", kind == REMOVED)
        )
        return changes
