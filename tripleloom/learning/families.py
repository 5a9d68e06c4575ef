"""Cluster compounds into families by running k-means on their class profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, explode, lit

from tripleloom.workspace import materialize


def cluster_by_classes(memberships: DataFrame, k: int = 16, seed: int = 1) -> DataFrame:
    """Return each ``compound`` with its ``n_classes`` and a ``cluster_no`` in ``[0, k)``.

    A class profile is a sparse multi-hot vector with one dimension per observed class. Identical
    profiles have the same nearest centroid, so they are always assigned to the same cluster.
    """
    profiles = materialize(
        memberships.groupBy("compound").agg(
            count("*").alias("n_classes"), collect_list("class_id").alias("classes")
        ),
        "profiles",
    )
    if profiles.isEmpty():
        return profiles.select("compound", "n_classes", lit(0).alias("cluster_no"))
    vectors = add_class_vectors(profiles)
    model = KMeans(k=k, seed=seed, maxIter=12, predictionCol="cluster_no").fit(vectors)
    return model.transform(vectors).select("compound", "n_classes", "cluster_no")


def add_class_vectors(profiles: DataFrame) -> DataFrame:
    """Multi-hot encode ``classes`` into a ``features`` column without truncating the vocabulary."""
    n_classes = profiles.select(explode("classes")).distinct().count()
    encoder = CountVectorizer(
        vocabSize=n_classes, inputCol="classes", outputCol="features"
    )
    return encoder.setBinary(True).fit(profiles).transform(profiles)
