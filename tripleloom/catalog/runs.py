"""Build run history: RDF provenance, lineage and stale input detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, lit

from tripleloom.catalog.layout import LAYOUT
from tripleloom.catalog.releases import (
    DATABASE_COLUMNS,
    RELEASE_COLUMNS,
    list_releases,
    newest_releases,
)
from tripleloom.functions.identifiers import mint_iri
from tripleloom.functions.times import format_utc_timestamp
from tripleloom.graph.mapping import PropertyMapping, rows_to_triples
from tripleloom.operators.joins import spread_join
from tripleloom.operators.ordered import top_k
from tripleloom.operators.traversal import transitive_closure
from tripleloom.vocabulary import VOCABULARY, Vocabulary


def build_provenance_triples(
    runs: DataFrame,
    vocabulary: Vocabulary = VOCABULARY,
    extra_mappings: Sequence[PropertyMapping] = (),
) -> DataFrame:
    """Map each run to a ``prov:Activity`` with its timestamps, release, inputs and outputs.

    ``extra_mappings`` adds further properties to each activity.
    """
    started_at, ended_at = (
        format_utc_timestamp(col(name)) for name in ("started_at", "ended_at")
    )
    return rows_to_triples(
        runs,
        mint_iri(vocabulary.run, col("run_id")),
        PropertyMapping.one(
            "rdf:type", lit(vocabulary.iri("prov:Activity")), kind="iri"
        ),
        PropertyMapping.one("store:category", "category"),
        PropertyMapping.one("store:database", "db_name"),
        PropertyMapping.one("store:release", "release_name"),
        PropertyMapping.one("dct:description", "run_note"),
        PropertyMapping.one("prov:startedAtTime", started_at, datatype="xsd:dateTime"),
        PropertyMapping.one("prov:endedAtTime", ended_at, datatype="xsd:dateTime"),
        PropertyMapping("prov:used", col("input_paths")),
        PropertyMapping("prov:generated", col("output_paths")),
        *extra_mappings,
        vocabulary=vocabulary,
    )


def compute_lineage(runs: DataFrame) -> DataFrame:
    """Return every upstream ``source_path`` of each ``output_path``, based on completed runs.

    ``distance`` is the minimum number of runs between them. A source is an origin if it has no
    upstream dependencies other than itself.
    """
    edges = (
        runs.filter(col("ended_at").isNotNull())
        .select(explode(array_distinct("output_paths")).alias("source"), "input_paths")
        .select("source", explode(array_distinct("input_paths")).alias("target"))
    )
    paths = transitive_closure(edges)
    derived = paths.select(
        col("source").alias("target"), lit(True).alias("derived")
    ).distinct()
    return spread_join(paths, derived, "target", "left").select(
        col("source").alias("output_path"),
        col("target").alias("source_path"),
        "distance",
        col("derived").isNull().alias("is_origin"),
    )


def find_stale_inputs(
    runs: DataFrame, listing: DataFrame, root: str = LAYOUT.root
) -> DataFrame:
    """For each latest release, find the superseded inputs of its most recent completed run."""
    latest_releases = newest_releases(listing, root)
    completed = runs.filter(col("ended_at").isNotNull())
    latest_runs = top_k(
        completed, RELEASE_COLUMNS, [desc("ended_at"), desc("run_id")], 1, "recency"
    )
    inputs = latest_runs.join(
        latest_releases, list(RELEASE_COLUMNS), "left_semi"
    ).select(
        "run_id",
        *RELEASE_COLUMNS,
        explode(array_distinct("input_paths")).alias("input_path"),
    )
    latest_paths = latest_releases.select(
        *DATABASE_COLUMNS, col("release_path").alias("newest_path")
    )
    superseded = (
        spread_join(list_releases(listing, root), latest_paths, DATABASE_COLUMNS)
        .filter(col("release_path") != col("newest_path"))
        .select(col("release_path").alias("input_path"), "newest_path")
    )
    return spread_join(inputs, superseded, "input_path").select(
        "run_id", "input_path", *RELEASE_COLUMNS, "newest_path"
    )
