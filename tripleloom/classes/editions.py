"""Migrate stored inferred class memberships between ontology versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    sort_array,
    when,
)

from tripleloom.classes.ontology import infer_transitive_memberships
from tripleloom.functions.identifiers import extract_class_id
from tripleloom.graph.changes import ADDED, KEPT, REMOVED, diff_rows
from tripleloom.graph.relations import matches_predicate
from tripleloom.sinks.commits import KeyedTable
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize

_MEMBERSHIP_COLUMNS = ("compound", "class_id")


def extract_ontology_terms(
    triples: DataFrame, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Convert ontology triples to a table of terms, with one row per subject class IRI.

    Parents and replacements that are not class IRIs are ignored. If a class has multiple labels,
    the first in sort order is used.
    """

    def get_literal(predicate: str) -> Column:
        return when(matches_predicate(predicate, "literal", vocabulary), col("o"))

    def get_object_class_id(predicate: str) -> Column:
        return when(
            matches_predicate(predicate, "iri", vocabulary),
            extract_class_id(col("o"), vocabulary),
        )

    return (
        triples.withColumn("chemont_id", extract_class_id(col("s"), vocabulary))
        .dropna(subset="chemont_id")
        .groupBy("chemont_id")
        .agg(
            F.min(get_literal("rdfs:label")).alias("class_name"),
            sort_array(collect_set(get_object_class_id("rdfs:subClassOf"))).alias(
                "is_a"
            ),
            (count_if(get_literal("owl:deprecated").isin("true", "1")) > 0).alias(
                "is_obsolete"
            ),
            F.min(get_object_class_id("dct:isReplacedBy")).alias("replaced_by"),
        )
    )


class InferredClasses:
    """A persisted table of inferred (``compound``, ``class_id``) memberships."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, "compound string, class_id string", _MEMBERSHIP_COLUMNS
        )

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._table.read()

    def start_from(self, memberships: DataFrame, terms: DataFrame) -> None:
        """Initialize the table using the ontology ``terms``. No-op if already initialized."""
        if not self._table.has_version(0):
            self._table.merge(infer_transitive_memberships(memberships, terms))

    def adopt(self, memberships: DataFrame, terms: DataFrame) -> DataFrame:
        """Recompute the inferred memberships from ``terms`` and merge the changes into the table.

        Returns the ``gained`` and ``lost`` classes of each changed compound.
        """
        kind = col("change_kind")
        inferred = infer_transitive_memberships(memberships, terms).select(
            *_MEMBERSHIP_COLUMNS
        )
        changes = materialize(
            diff_rows(self.read(), inferred).filter(kind != KEPT), "class-changes"
        )
        self._table.merge(changes.withColumn("_deleted", kind == REMOVED))

        def collect_classes(change_kind: str) -> Column:
            return sort_array(collect_list(when(kind == change_kind, col("class_id"))))

        by_compound = changes.groupBy("compound")
        return by_compound.agg(
            collect_classes(ADDED).alias("gained"),
            collect_classes(REMOVED).alias("lost"),
        )
