"""Graph analysis of compound co-mentions and publication citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tripleloom.graph.relations import select_iri_property
from tripleloom.operators.bipartite import BipartiteGraph, personalized_pagerank
from tripleloom.operators.overlap import named_overlapping_pairs
from tripleloom.operators.traversal import nearest_origins
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import create_empty_table, materialize, run_in_parallel

_PAIR_NAMES = {"member_a": "compound_a", "member_b": "compound_b"}


def build_mention_graph(mentions: DataFrame) -> BipartiteGraph:
    """Build a bipartite graph with publications as groups and mentioned compounds as members."""
    return BipartiteGraph.of(mentions, group="publication", member="compound")


def compute_comentions(mentions: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return compound pairs that share at least ``min_shared`` publications, with ``lift``."""
    graph = build_mention_graph(mentions)
    degree_product = col("n_a").cast("double") * col("n_b")
    lift = col("n_shared") * float(graph.groups.count()) / degree_product
    return (
        named_overlapping_pairs(graph, min_shared)
        .withColumnsRenamed(_PAIR_NAMES)
        .withColumn("lift", lift)
    )


def find_similar_compounds(
    mentions: DataFrame, min_jaccard: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Find all compound pairs meeting both thresholds, by exact Jaccard over publication sets."""
    n_shared = col("n_shared")
    return (
        named_overlapping_pairs(build_mention_graph(mentions), min_shared, min_jaccard)
        .withColumnsRenamed(_PAIR_NAMES)
        .withColumn("jaccard", n_shared / (col("n_a") + col("n_b") - n_shared))
        .drop("n_a", "n_b")
    )


def compute_compound_pagerank(
    mentions: DataFrame, compounds: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute personalized PageRank for each mentioned compound, using ``compounds`` as sources.

    The result is empty if no source compound is mentioned.
    """
    spark = mentions.sparkSession
    graph, source_names = run_in_parallel(
        spark,
        lambda: build_mention_graph(mentions),
        lambda: materialize(
            compounds.select(col("compound").alias("member_name")), "chosen"
        ),
    )
    sources = materialize(
        graph.members.join(source_names, "member_name", "left_semi"), "sources"
    )
    n_sources = sources.count()
    if not n_sources:
        return create_empty_table(
            spark, "compound string, is_source boolean, score double"
        )
    personalization = sources.select("member", lit(1 / n_sources).alias("score"))
    return (
        graph.members.join(
            personalized_pagerank(graph, personalization, steps=steps), "member", "left"
        )
        .join(sources.select("member", lit(True).alias("is_source")), "member", "left")
        .fillna({"is_source": False, "score": 0.0})
        .select(col("member_name").alias("compound"), "is_source", "score")
    )


def find_reachable_publications(
    descriptions: DataFrame, source_type: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Traverse citations from ``source_type`` publications; return distance and nearest source."""
    citations = select_iri_property(descriptions, "cito:cites", vocabulary).toDF(
        "source", "target"
    )
    types = select_iri_property(descriptions, "rdf:type", vocabulary).toDF(
        "node", "type"
    )
    sources = types.filter(col("type") == vocabulary.iri(source_type))
    return nearest_origins(citations, sources).toDF(
        "publication", "distance", "nearest_source"
    )
