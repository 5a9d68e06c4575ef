"""Inference and validation over the class ontology.

``terms`` has one row per ``chemont_id``, with the columns ``is_a`` (parent ids), ``is_obsolete``
and ``replaced_by``. The hierarchy may contain cycles and references to ids that have no row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    transform,
    when,
)

from tripleloom.classes.graphs import GRAPH_NAMES, explode_parent_classes
from tripleloom.functions.identifiers import class_iri
from tripleloom.graph.mapping import PropertyMapping, rows_to_triples
from tripleloom.operators.columns import union_with_source
from tripleloom.operators.joins import semi_join, spread_join
from tripleloom.operators.traversal import transitive_closure
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize, run_in_parallel


def ancestors(terms: DataFrame) -> DataFrame:
    """Return each ``class_id`` with every proper ``ancestor_id`` and its minimum ``distance``."""
    edges = terms.select(
        col("chemont_id").alias("source"), explode("is_a").alias("target")
    )
    return transitive_closure(edges).toDF("class_id", "ancestor_id", "distance")


def infer_transitive_memberships(memberships: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each compound's asserted classes and their ancestors, at the minimum ``distance``."""
    asserted, closure = _materialize_memberships_and_closure(
        memberships.select("compound", "class_id"), terms
    )
    return (
        _expand_to_ancestors(asserted, closure, "compound")
        .groupBy("compound", "class_id")
        .agg(F.min("distance").alias("distance"))
    )


def filter_most_specific(memberships: DataFrame, terms: DataFrame) -> DataFrame:
    """Drop memberships implied by another class of the same compound.

    Classes on the same cycle do not eliminate each other.
    """
    asserted, closure = _materialize_memberships_and_closure(memberships, terms)
    pairs = closure.drop("distance")
    acyclic_pairs = pairs.join(
        pairs.toDF("ancestor_id", "class_id"), pairs.columns, "left_anti"
    )
    implied = spread_join(asserted, acyclic_pairs, "class_id").select(
        "compound", "ancestor_id"
    )
    join_keys = ["compound", "class_id"]
    return asserted.join(implied.toDF(*join_keys).distinct(), join_keys, "anti")


def compute_rollup(
    memberships: DataFrame, mention_pairs: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count each class's asserted members and its subtree's distinct compounds and publications."""
    asserted, closure = _materialize_memberships_and_closure(
        memberships.select("compound", "class_id"), terms
    )
    compound_counts = (
        _expand_to_ancestors(asserted, closure, "compound")
        .groupBy("class_id")
        .agg(
            count_if(col("distance") == 0).alias("n_own"),
            count_distinct("compound").alias("n_compounds"),
        )
    )
    publication_classes = spread_join(mention_pairs, asserted, "compound").select(
        "publication", "class_id"
    )
    publication_counts = (
        _expand_to_ancestors(
            materialize(publication_classes.distinct(), "covered-classes"),
            closure,
            "publication",
        )
        .groupBy("class_id")
        .agg(count_distinct("publication").alias("n_publications"))
    )
    return (
        terms.select(col("chemont_id").alias("class_id"))
        .join(compound_counts, "class_id", "left")
        .join(publication_counts, "class_id", "left")
        .fillna(0)
    )


def resolve_successors(terms: DataFrame) -> DataFrame:
    """Map each obsolete ``old_class_id`` to the current class that replaces it, if any."""
    edges = (
        terms.filter("is_obsolete")
        .select("chemont_id", "replaced_by")
        .toDF("source", "target")
    )
    current = terms.filter(~col("is_obsolete")).select(
        col("chemont_id").alias("target")
    )
    return (
        edges.select("source")
        .join(transitive_closure(edges).join(current, "target"), "source", "left")
        .toDF("old_class_id", "new_class_id", "hops")
    )


def find_membership_replacements(memberships: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each membership in an obsolete class with its replacement class."""
    asserted, successors = run_in_parallel(
        terms.sparkSession,
        lambda: materialize(memberships.select("compound", "class_id"), "memberships"),
        lambda: resolve_successors(terms),
    )
    replacements = spread_join(
        asserted.toDF("compound", "old_class_id"), successors, "old_class_id"
    )
    existing = asserted.toDF("compound", "new_class_id").withColumn(
        "already_member", lit(True)
    )
    return (
        spread_join(replacements, existing, ["compound", "new_class_id"], "left")
        .fillna({"already_member": False})
        .select("compound", "old_class_id", "new_class_id", "hops", "already_member")
    )


def find_invalid_class_ids(answers: DataFrame, terms: DataFrame) -> DataFrame:
    """Return unknown or obsolete class ids in ``answers``, with key counts and an example key."""
    direct, alternative = GRAPH_NAMES
    usage_counts = (
        explode_parent_classes(
            answers.withColumn(alternative, array_distinct(alternative))
        )
        .groupBy("class_id")
        .agg(
            count_if(col("graph_name") == direct).alias("n_direct"),
            count_if(col("graph_name") == alternative).alias("n_alternative"),
            F.min("inchikey").alias("example_key"),
        )
    )
    is_obsolete = col("is_obsolete")
    finding = when(is_obsolete.isNull(), "unknown").when(is_obsolete, "obsolete")
    return (
        usage_counts.join(
            terms.withColumnRenamed("chemont_id", "class_id"), "class_id", "left"
        )
        .select(
            "class_id",
            finding.alias("finding"),
            "n_direct",
            "n_alternative",
            "example_key",
        )
        .filter(col("finding").isNotNull())
    )


def validate_ontology(terms: DataFrame) -> DataFrame:
    """Check hierarchy, replacements and names; return one row per ``class_id`` and ``finding``."""
    closure, successors = run_in_parallel(
        terms.sparkSession, lambda: ancestors(terms), lambda: resolve_successors(terms)
    )
    classes = terms.withColumnRenamed("chemont_id", "class_id")
    edges = classes.select(
        "class_id", "is_obsolete", explode("is_a").alias("parent")
    ).dropna()
    parents = terms.select("chemont_id", "is_obsolete").toDF(
        "parent", "parent_is_obsolete"
    )
    edges = spread_join(edges, parents, "parent", "left")
    reversed_closure = closure.select("class_id", "ancestor_id").toDF(
        "parent", "class_id"
    )
    cycle_edges = semi_join(edges, reversed_closure, "parent", "class_id").unionByName(
        edges.filter(col("parent") == col("class_id"))
    )
    duplicate_names = classes.groupBy("class_name").count().filter(col("count") > 1)
    without_successor = successors.filter(col("new_class_id").isNull())
    findings = {
        "unknown_parent": edges.filter(col("parent_is_obsolete").isNull()),
        "obsolete_parent": edges.filter(
            col("parent_is_obsolete") & ~col("is_obsolete")
        ),
        "cycle": cycle_edges,
        "no_successor": without_successor.withColumnRenamed("old_class_id", "class_id"),
        "unnamed": classes.filter(col("class_name").isNull()),
        "shared_name": semi_join(classes, duplicate_names, "class_name"),
    }
    ids_by_finding = {name: df.select("class_id") for name, df in findings.items()}
    return (
        union_with_source(ids_by_finding, "finding")
        .select("class_id", "finding")
        .distinct()
    )


def build_ontology_triples(
    terms: DataFrame, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Convert the ontology to RDF triples, using the same class IRIs as the class graphs."""
    to_iri = partial(class_iri, vocabulary=vocabulary)
    return rows_to_triples(
        terms,
        to_iri(col("chemont_id")),
        PropertyMapping.one("rdf:type", lit(vocabulary.iri("owl:Class")), kind="iri"),
        PropertyMapping.one("rdfs:label", "class_name"),
        PropertyMapping(
            "rdfs:subClassOf",
            transform("is_a", lambda parent: to_iri(parent)),
            kind="iri",
        ),
        PropertyMapping.one(
            "owl:deprecated", when(col("is_obsolete"), True), datatype="xsd:boolean"
        ),
        PropertyMapping.one("dct:isReplacedBy", to_iri(col("replaced_by")), kind="iri"),
        vocabulary=vocabulary,
    )


def _materialize_memberships_and_closure(
    memberships: DataFrame, terms: DataFrame
) -> list[DataFrame]:
    """Materialize the memberships and the ontology's transitive closure in parallel."""
    return run_in_parallel(
        terms.sparkSession,
        lambda: materialize(memberships, "memberships"),
        lambda: ancestors(terms),
    )


def _expand_to_ancestors(
    df: DataFrame, closure: DataFrame, entity_col: str
) -> DataFrame:
    """Pair each row's ``entity_col`` with its class (distance 0) and that class's ancestors."""
    inherited = spread_join(df, closure, "class_id").select(
        entity_col, "ancestor_id", "distance"
    )
    return df.select(entity_col, "class_id", lit(0).alias("distance")).union(inherited)
