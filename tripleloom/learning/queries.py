"""Queries that train a model on a data directory and return its predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripleloom.corpus import Corpus
from tripleloom.learning import families, suggestions, superclass
from tripleloom.vocabulary import VOCABULARY, Vocabulary


def suggest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional compounds per publication for curators to review.

    The latest release is held out of training, so its new mentions can be used for evaluation.
    """
    corpus = Corpus(spark, data_dir)
    latest_release = (
        corpus.table("mention_triples").agg(F.max("release_name")).first()[0]
    )
    return suggestions.recommend_compounds(
        corpus.mentions().filter(col("release_name") != latest_release)
    )


def cluster_compounds(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Cluster the classified compounds into 16 families by class profile."""
    return families.cluster_by_classes(
        Corpus(spark, data_dir, vocabulary).memberships()
    )
