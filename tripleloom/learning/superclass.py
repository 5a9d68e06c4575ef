"""Predict a compound's superclass from the publications that mention it.

Each labelled compound contributes a weighted vote for its class to every publication that mentions
it. These votes are aggregated into a class distribution per topic. A publication's class scores are
its own votes plus its topics' distributions, and a compound is assigned the class with the highest
total score across its publications. Every step is a join and a sum, so the model stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, sqrt

from tripleloom.literature.networks import build_mention_graph
from tripleloom.operators.bipartite import BipartiteGraph
from tripleloom.operators.joins import spread_join
from tripleloom.operators.ordered import top_k
from tripleloom.workspace import materialize, run_in_parallel

# Weights are fixed-point integers so that sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


def predict(
    mentions: DataFrame, topics: DataFrame, labels: DataFrame, held_out: Column
) -> DataFrame:
    """Return each mentioned compound with ``known_class``, ``held_out`` and ``predicted_class``.

    ``labels`` has columns ``compound`` and ``superclass``; if a compound has several labels, the
    minimum is used. Labels where ``held_out`` is true are excluded from training for evaluation.
    """
    known_labels = labels.groupBy("compound").agg(
        F.min("superclass").alias("known_class")
    )
    graph, known_labels = run_in_parallel(
        mentions.sparkSession,
        lambda: build_mention_graph(mentions),
        lambda: materialize(known_labels, "labels"),
    )
    compounds = materialize(
        graph.members.withColumnRenamed("member_name", "compound")
        .join(known_labels, "compound", "left")
        .withColumn("held_out", col("known_class").isNotNull() & held_out),
        "compounds",
    )
    training = compounds.filter(
        col("known_class").isNotNull() & ~col("held_out")
    ).select("member", col("known_class").alias("label"))
    majority_class = (
        training.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    predicted = coalesce(
        "label", lit(majority_class and majority_class.label).cast("string")
    )
    return compounds.join(
        _select_best_labels(graph, topics, training), "member", "left"
    ).select("compound", "known_class", "held_out", predicted.alias("predicted_class"))


def _sum_label_weights(df: DataFrame, key: str, weight: Column) -> DataFrame:
    return df.groupBy(key, "label").agg(F.sum(weight.cast("bigint")).alias("weight"))


def _select_best_labels(
    graph: BipartiteGraph, topics: DataFrame, training: DataFrame
) -> DataFrame:
    """Return the highest-scoring label for each member, omitting members with no scores."""
    weight = col("weight")
    group_degree = col("group_degree")
    # Down-weight high-degree compounds and publications, which are less informative.
    vote_weight = _FIXED_POINT_SCALE / (sqrt("member_degree") * group_degree)
    votes = materialize(
        _sum_label_weights(
            spread_join(graph.edges, training, "member"), "group", vote_weight
        ),
        "votes",
    )

    topics = spread_join(topics.toDF("group_name", "topic"), graph.groups, "group_name")
    topics = materialize(topics.drop("group_name"), "topics")
    # Add one vote to the denominator as smoothing, which limits the influence of rare topics.
    smoothed_total = (
        F.sum(weight).over(Window.partitionBy("topic")) + _FIXED_POINT_SCALE
    )
    distributions = _sum_label_weights(
        spread_join(topics, votes, "group"), "topic", weight
    ).withColumn("weight", weight / smoothed_total * _FIXED_POINT_SCALE)
    topic_votes = spread_join(topics, distributions, "topic").select(
        "group", "label", (weight / group_degree).alias("weight")
    )
    group_scores = _sum_label_weights(topic_votes.unionByName(votes), "group", weight)
    member_scores = _sum_label_weights(
        spread_join(graph.edges, group_scores, "group"), "member", weight
    )
    return top_k(member_scores, ["member"], [desc("weight"), "label"], 1, "place")
