"""Identifier validation, link conflict detection and entity resolution."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tripleloom.functions.terms import matches
from tripleloom.graph.relations import LINK_PREDICATE, select_iri_property
from tripleloom.operators.joins import spread_join
from tripleloom.operators.traversal import connected_components
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize

_NUMBER = "[1-9][0-9]*+"
_STRUCTURE_KEY = "[A-Z]{14}-[A-Z]{10}-[A-Z]"


def find_malformed_identifiers(
    mention_triples: DataFrame,
    key_triples: DataFrame,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Count malformed identifiers in mentions and links by ``field_name`` and ``bad_value``."""
    publication_regex = re.escape(vocabulary.iri("reference:PMID")) + _NUMBER
    compound_regex = re.escape(vocabulary.iri("compound:CID")) + _NUMBER
    key_regex = re.escape(vocabulary.inchikey) + _STRUCTURE_KEY

    def validate(field_name: str, column: str, pattern: str) -> Column:
        return struct(
            lit(field_name).alias("field_name"),
            col(column).alias("bad_value"),
            matches(col(column), pattern).alias("fits"),
        )

    mention_checks = validate("mention_publication", "s", publication_regex), validate(
        "mention_compound", "o", compound_regex
    )
    link_checks = validate("link_key", "s", key_regex), validate(
        "link_compound", "o", compound_regex
    )
    mentions = mention_triples.filter(col("o_kind") == "iri")
    links = select_iri_property(key_triples, LINK_PREDICATE, vocabulary)
    return (
        mentions.select(inline(array(*mention_checks)))
        .union(links.select(inline(array(*link_checks))))
        .filter(~col("fits"))
        .groupBy("field_name", "bad_value")
        .agg(count("*").alias("n_rows"))
    )


def find_link_conflicts(links: DataFrame, classifications: DataFrame) -> DataFrame:
    """Find one-to-many compound/key links in either direction and count distinct direct parents."""

    def group_key(kind: str, column: str) -> Column:
        return struct(lit(kind).alias("conflict_kind"), col(column).alias("subject_id"))

    groups = array(
        group_key("many_keys", "compound"), group_key("many_compounds", "inchikey")
    )
    return (
        spread_join(
            links.select("compound", "inchikey").distinct(),
            classifications,
            "inchikey",
            "left",
        )
        .select(inline(groups), "direct_parent")
        .groupBy("conflict_kind", "subject_id")
        .agg(
            count("*").alias("n_partners"),
            count_distinct("direct_parent").alias("n_classes"),
        )
        .filter(col("n_partners") > 1)
    )


def compute_identity_clusters(links: DataFrame) -> DataFrame:
    """Assign each linked compound to a cluster using connected components over shared keys.

    Compounds that share a key are connected to the minimum compound ID rather than pairwise, so a
    placeholder key shared by a million compounds produces only a million edges.
    """
    pairs = links.select("compound", "inchikey").distinct()
    min_ids = pairs.groupBy("inchikey").agg(F.min("compound").alias("target"))
    edges = materialize(
        spread_join(pairs, min_ids, "inchikey").select(
            col("compound").alias("source"), "target"
        ),
        "shared-keys",
    )
    members = (
        edges.groupBy(col("source").alias("node"))
        .agg(count_if(col("source") == col("target")).alias("n_owned_keys"))
        .join(connected_components(edges), "node", "left")
        .withColumn("cluster_id", coalesce("component", "node"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("n_compounds"), F.sum("n_owned_keys").alias("n_keys")
    )
    return spread_join(members, cluster_sizes, "cluster_id").select(
        col("node").alias("compound"), "cluster_id", "n_compounds", "n_keys"
    )
