"""Publication counts, yearly trends and topic associations for each chemical class.

``memberships`` is unique on ``(compound, class_id)`` and ``mention_pairs`` is unique on
``(publication, compound)``. A publication *covers* the classes of the compounds it mentions.

A compound can be a hot key in the mentions, but has only one row per class in the memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from tripleloom.functions.sketches import distinct_sketch
from tripleloom.operators.bipartite import count_distinct_targets
from tripleloom.operators.joins import semi_join, spread_join, tiled_join
from tripleloom.operators.ordered import top_k
from tripleloom.workspace import materialize, materialize_all


def count_literature_by_class(
    memberships: DataFrame, mention_pairs: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the name, compound counts and publication count of each non-empty class."""
    members, mentions = materialize_all(
        memberships,
        mention_pairs.select("compound", "publication"),
        label="class-literature",
    )
    mentioned = mentions.select("compound", lit(True).alias("is_mentioned")).distinct()
    compound_counts = (
        members.join(mentioned, "compound", "left")
        .groupBy("class_id")
        .agg(
            count("*").alias("n_compounds"),
            count_if("is_direct").alias("n_direct"),
            count("is_mentioned").alias("n_mentioned"),
        )
    )
    publication_counts = count_distinct_targets(
        members.select("class_id", "compound"), mentions, "n_publications"
    )
    names = terms.select(col("chemont_id").alias("class_id"), "class_name")
    return (
        compound_counts.join(publication_counts, "class_id", "left")
        .join(names, "class_id", "left")
        .fillna({"n_publications": 0})
        .select(
            "class_id",
            "class_name",
            "n_compounds",
            "n_direct",
            "n_mentioned",
            "n_publications",
        )
    )


def rank_compounds_by_publications(
    memberships: DataFrame, mention_pairs: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` compounds per class, by publication count and then ascending IRI."""
    counts = mention_pairs.groupBy("compound").agg(count("*").alias("n_publications"))
    order = [desc("n_publications"), "compound"]
    ranked = top_k(
        memberships.join(counts, "compound"), ["class_id"], order, k, "place"
    )
    return ranked.select("class_id", "place", "compound", "n_publications")


def compute_yearly_trend(
    memberships: DataFrame, mention_pairs: DataFrame, years: DataFrame
) -> DataFrame:
    """Count publications by class and year, with their share of the year and a running total."""
    members, dated_mentions = materialize_all(
        memberships,
        spread_join(mention_pairs, years, "publication"),
        label="dated-literature",
    )
    totals = dated_mentions.groupBy("pub_year").agg(
        count_distinct("publication").alias("n_in_year")
    )
    counts = (
        spread_join(dated_mentions, members, "compound")
        .groupBy("class_id", "pub_year")
        .agg(count_distinct("publication").alias("n_publications"))
    )
    # Valid years have four digits, which bounds the size of both the broadcast and the window.
    cumulative_window = Window.partitionBy("class_id").orderBy("pub_year")
    return counts.join(broadcast(totals), "pub_year").select(
        *counts.columns,
        (col("n_publications") / col("n_in_year")).alias("year_share"),
        F.sum("n_publications").over(cumulative_window).alias("n_cumulative"),
    )


def compute_topic_association(
    memberships: DataFrame,
    mention_pairs: DataFrame,
    topics: DataFrame,
    min_shared: int = 3,
) -> DataFrame:
    """Compute odds ratio and chi-square for class-topic pairs in ``min_shared``+ publications.

    The population is all publications that cover at least one class and have at least one topic.
    """
    covered = spread_join(mention_pairs, memberships, "compound").select(
        "publication", "class_id"
    )
    covered = materialize(
        semi_join(covered, topics, "publication").distinct(), "covered"
    )
    topics = materialize(semi_join(topics, covered, "publication"), "topics")
    population = covered.select("publication").distinct().count()

    pairs = (
        tiled_join(covered, topics, "publication")
        .groupBy("class_id", "topic")
        .agg(count("*").alias("n_both"))
        .filter(col("n_both") >= min_shared)
    )
    for df, key, name in (
        (covered, "class_id", "n_class"),
        (topics, "topic", "n_topic"),
    ):
        pairs = spread_join(pairs, df.groupBy(key).agg(count("*").alias(name)), key)

    both, n_class, n_topic = (
        col(name).cast("double") for name in ("n_both", "n_class", "n_topic")
    )
    class_only = n_class - both
    topic_only = n_topic - both
    neither = population - n_class - topic_only
    odds_ratio = (
        (both + 0.5) * (neither + 0.5) / ((class_only + 0.5) * (topic_only + 0.5))
    )
    chi_square = try_divide(
        population * (both * neither - class_only * topic_only) ** 2,
        n_class * (population - n_class) * n_topic * (population - n_topic),
    )
    return pairs.select(
        "class_id", "topic", "n_both", "n_class", "n_topic"
    ).withColumns({"odds_ratio": odds_ratio, "chi_square": chi_square})


def estimate_publication_counts(
    memberships: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Estimate each class's distinct publication count, per release and cumulatively.

    Mentions are pre-aggregated into HyperLogLog sketches, so a hot key joins as one row per release.
    """
    compound_sketches = mentions.groupBy("compound", "release_name").agg(
        distinct_sketch("publication").alias("sketch")
    )
    cumulative_window = Window.partitionBy("class_id").orderBy("release_name")
    cumulative_sketch = hll_union_agg("sketch").over(cumulative_window)
    return (
        memberships.join(compound_sketches, "compound")
        .groupBy("class_id", "release_name")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "class_id",
            "release_name",
            hll_sketch_estimate("sketch").alias("approx_publications"),
            hll_sketch_estimate(cumulative_sketch).alias("approx_so_far"),
        )
    )
