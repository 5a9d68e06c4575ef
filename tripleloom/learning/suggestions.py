"""Recommend additional compounds that a publication is likely to discuss.

A compound's base score is its popularity: the fraction of publications that mention it. Each
association rule "a -> compound" increases that score for publications that mention a. If no rule
applies, the score is popularity alone. The top recommendations are therefore always among the
rule-based candidates and the most popular unmentioned compounds, so only those need to be scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from tripleloom.literature.networks import build_mention_graph
from tripleloom.operators.bipartite import BipartiteGraph
from tripleloom.operators.joins import spread_join
from tripleloom.operators.ordered import scan, top_k
from tripleloom.operators.overlap import overlapping_pairs
from tripleloom.operators.portions import estimate_task_count
from tripleloom.workspace import materialize_lookup_table, materialize, run_in_parallel

# Minimum support (shared publications) and minimum probability gain for an association rule.
MIN_SHARED = 3
MIN_GAIN = 0.03
# Pseudocount that shrinks gains, as if each compound had this many extra no-effect publications.
SHRINKAGE = 10

# Columns that describe a candidate compound. The popularity rank doubles as its unique key.
_RANKED = ["rank", "member_degree"]


def recommend_compounds(mentions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unmentioned compounds for each publication, ranked by ``place``.

    Only mentions and rule-based candidates are shuffled by publication. The most popular compounds
    are the same for every publication, so they are broadcast to the final top-k selection.
    """
    spark = mentions.sparkSession
    graph = build_mention_graph(mentions)
    n_publications = max(graph.groups.count(), 1)
    order = [desc("member_degree"), "member_name"]
    rules, members = run_in_parallel(
        spark,
        lambda: materialize(_mine_rules(graph, n_publications), "rules"),
        lambda: materialize(
            scan(graph.members, [], order, sums={"rank": lit(1)}), "ranks"
        ),
    )
    sources = rules.select("member").union(members.select("member"))
    n_rows = (
        spread_join(sources, members, "member").agg(F.sum("member_degree")).first()[0]
        or 0
    )
    # A numeric row uses about a third as much memory as a triple.
    n_tasks = estimate_task_count(spark, n_rows // 3)
    rank, gain = col("rank"), col("gain")

    def build_sort_key(rule_gain: Column) -> Column:
        score = col("member_degree") / n_publications + rule_gain
        return struct((-score).alias("cost"), rank)

    is_mentioned = col("is_held")
    candidates_by_group = (
        _generate_candidates(graph, members, rules)
        .unionByName(_beyond_the_top(graph, members, k).withColumn("gain", lit(0.0)))
        .repartition(n_tasks, "group")
        .groupBy("group", *_RANKED)
        .agg(F.sum(gain).alias("gain"), bool_or(gain.isNull()).alias("is_held"))
        .groupBy("group")
        .agg(
            collect_list(when(~is_mentioned, build_sort_key(gain))).alias("proposed"),
            collect_list(when(rank <= 2 * k, rank)).alias("taken"),
        )
    )
    top_members = members.filter(rank <= 2 * k)
    popular = top_members.agg(collect_list(build_sort_key(lit(0.0))).alias("popular"))
    fallbacks = F.filter(
        "popular", lambda candidate: ~array_contains("taken", candidate["rank"])
    )
    top_candidates = F.slice(sort_array(concat("proposed", fallbacks)), 1, k)
    recommendations = materialize(
        candidates_by_group.join(graph.groups.repartition(n_tasks, "group"), "group")
        .crossJoin(broadcast(popular))
        .select("group_name", posexplode(top_candidates).alias("no", "choice"))
        .select("group_name", "no", "choice.*"),
        "suggestions",
    )
    names = members.select("rank", "member_name")
    long_tail = recommendations.filter(rank > 2 * k)
    long_tail_names = materialize_lookup_table(
        names.join(long_tail.select(rank).distinct(), "rank"), "suggested"
    )
    return (
        recommendations.join(broadcast(top_members.select(names.columns)), "rank")
        .unionByName(spread_join(long_tail, long_tail_names, "rank"))
        .select(
            col("group_name").alias("publication"),
            (col("no") + 1).alias("place"),
            col("member_name").alias("compound"),
            (-col("cost")).alias("score"),
        )
    )


def _mine_rules(graph: BipartiteGraph, n_publications: int) -> DataFrame:
    """Mine association rules ``member -> implied`` with their ``gain`` in mention probability."""
    excess_support = col("n_shared") - col("n_a") / n_publications * col("n_b")

    def build_rule(antecedent: str, consequent: str) -> Column:
        gain = excess_support / (col(f"n_{antecedent}") + SHRINKAGE)
        return struct(
            col(antecedent).alias("member"),
            col(consequent).alias("implied"),
            gain.alias("gain"),
        )

    return (
        overlapping_pairs(graph, MIN_SHARED)
        .select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
        .filter(col("gain") >= MIN_GAIN)
    )


def _generate_candidates(
    graph: BipartiteGraph, members: DataFrame, rules: DataFrame
) -> DataFrame:
    """Expand each mention into its rule consequents, plus its own compound with null ``gain``."""
    ranked = members.select("member", *_RANKED)
    consequents = spread_join(
        rules, ranked.withColumnRenamed("member", "implied"), "implied"
    )
    candidates = consequents.drop("implied").unionByName(
        ranked, allowMissingColumns=True
    )
    edges = graph.edges.drop("member_degree")
    gain = col("gain") / sqrt("group_degree")
    return spread_join(edges, candidates, "member").select(
        "group", *_RANKED, gain.alias("gain")
    )


def _beyond_the_top(graph: BipartiteGraph, members: DataFrame, k: int) -> DataFrame:
    """Return extra popularity-based candidates for groups that need more than the top 2k ranks.

    These groups already contain more than ``k`` of the top 2k members. Each of a group's ``k`` most
    popular missing members is either in the top ``k`` or at most ``k`` ranks after one it contains.
    """
    rank = col("rank")
    ranks = members.select("member", "rank")
    top_by_group = graph.edges.join(
        broadcast(ranks.filter(rank <= 2 * k)), "member"
    ).groupBy("group")
    saturated_groups = materialize_lookup_table(
        top_by_group.count().filter(col("count") > k).select("group"), "crowded"
    )
    edges = spread_join(graph.edges, saturated_groups, "group", "left_semi")
    mentioned = spread_join(edges, ranks, "member").filter(
        rank <= col("group_degree") + k
    )
    mentioned = materialize(mentioned.select("group", rank), "held")
    next_ranks = mentioned.select(
        "group", explode(sequence(rank + 1, rank + k)).alias("rank")
    )
    candidates = spread_join(next_ranks.distinct(), members.select(*_RANKED), "rank")
    return candidates.select("group", *_RANKED)
