"""Extract the subgraph for a set of compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.graph.relations import LINK_PREDICATE, matches_predicate
from tripleloom.operators.joins import semi_join
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize


def extract_compound_subgraph(
    compounds: DataFrame,
    key_triples: DataFrame,
    mention_triples: DataFrame,
    reference_triples: DataFrame,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Return distinct triples for the compounds' links, mentions and mentioning publications.

    Includes all triples of each publication and of the blank nodes it references directly.
    """
    compound_iris = materialize(
        compounds.select(col("compound").alias("o")), "chosen-compounds"
    )
    links = semi_join(
        key_triples.filter(matches_predicate(LINK_PREDICATE, "iri", vocabulary)),
        compound_iris,
        "o",
    )
    mentions = semi_join(
        mention_triples.filter(col("o_kind") == "iri"), compound_iris, "o"
    )
    mentions = materialize(mentions.select(*TRIPLE_COLUMNS), "chosen-mentions")
    publications = materialize(
        semi_join(reference_triples, mentions, "s"), "chosen-descriptions"
    )
    blank_nodes = publications.filter(col("o_kind") == "bnode").select(
        col("o").alias("s")
    )
    blank_node_triples = semi_join(reference_triples, blank_nodes, "s")
    return (
        mentions.union(links.select(*TRIPLE_COLUMNS))
        .union(publications.select(*TRIPLE_COLUMNS))
        .union(blank_node_triples.select(*TRIPLE_COLUMNS))
        .distinct()
    )
