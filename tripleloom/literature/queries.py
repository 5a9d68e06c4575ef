"""Literature analytics queries for compounds and their chemical classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.corpus import SUPERCLASS, Corpus
from tripleloom.literature import class_reports, networks
from tripleloom.vocabulary import VOCABULARY, Vocabulary


def class_literature_counts(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Count the compounds and publications for each class."""
    corpus = Corpus(spark, data_dir, vocabulary)
    terms = corpus.table("class_terms")
    return class_reports.count_literature_by_class(
        corpus.memberships(), corpus.mention_pairs(), terms
    )


def top_compounds_per_class(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return the top five compounds in each class by publication count."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return class_reports.rank_compounds_by_publications(
        corpus.memberships(), corpus.mention_pairs()
    )


def approx_class_reach(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Estimate each class's distinct publication count, per release and cumulatively."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return class_reports.estimate_publication_counts(
        corpus.memberships(), corpus.mentions()
    )


def compound_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compound pairs that are co-mentioned in at least three publications."""
    return networks.compute_comentions(Corpus(spark, data_dir).mentions())


def similar_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds with similar publication sets, such as salts or duplicate records."""
    return networks.find_similar_compounds(Corpus(spark, data_dir).mentions())


def rank_related_compounds(
    spark: SparkSession,
    data_dir: str,
    superclass: str = SUPERCLASS,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Score all mentioned compounds by proximity to a superclass, using personalized PageRank."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return networks.compute_compound_pagerank(
        corpus.mentions(), corpus.compounds_in(superclass)
    )


def citation_reach(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return all publications reachable from review articles, with their citation distance."""
    descriptions = Corpus(spark, data_dir).table("reference_triples")
    return networks.find_reachable_publications(
        descriptions, "fabio:ReviewArticle", vocabulary
    )
