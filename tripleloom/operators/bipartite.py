"""Bipartite graphs of groups and members, such as publications and the compounds they mention."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tripleloom.operators.joins import SALT_ROWS, repeated_join, spread_join
from tripleloom.operators.portions import estimate_task_count
from tripleloom.workspace import (
    LoopState,
    materialize_lookup_table,
    materialize,
    run_in_parallel,
)

# Checkpoint interval, in PageRank rounds (members to groups and back).
_TRIPS_PER_SAVE = 2


@dataclass(frozen=True)
class BipartiteGraph:
    """A materialized graph with numeric node IDs, which are much cheaper to shuffle than IRIs.

    ``groups`` has the columns ``group``, ``group_name`` and ``group_degree``; ``members`` has the
    equivalent member columns. ``edges`` has the IDs and degrees of both endpoints.
    """

    groups: DataFrame
    members: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, df: DataFrame, group: str, member: str) -> BipartiteGraph:
        """Build a graph with one edge per distinct (group, member) pair. Neither may be null."""
        named_edges = materialize(
            df.select(group, member).toDF("group_name", "member_name").distinct(),
            "named-edges",
        )

        def build_nodes(side: str) -> DataFrame:
            degrees = named_edges.groupBy(f"{side}_name").agg(
                count("*").alias(f"{side}_degree")
            )
            return materialize(
                degrees.withColumn(side, monotonically_increasing_id()), "nodes"
            )

        groups, members = run_in_parallel(
            df.sparkSession, lambda: build_nodes("group"), lambda: build_nodes("member")
        )
        edges = spread_join(
            spread_join(named_edges, groups, "group_name"), members, "member_name"
        )
        return cls(
            groups,
            members,
            materialize(edges.drop("group_name", "member_name"), "edges"),
        )


def personalized_pagerank(
    graph: BipartiteGraph, base: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return the ``score`` of each reached ``member`` after ``steps`` synchronous iterations.

    ``base`` is the personalization vector (``member``, ``score``) used to start and restart the
    walk. Groups have no base score, so member scores depend only on their values two steps earlier.
    Each side is therefore updated only on alternate steps, which halves the number of joins.
    """
    if steps % 2:
        raise ValueError("the number of steps must be even")

    def compute_contribs(
        scored_edges: DataFrame, source: str, target: str
    ) -> DataFrame:
        contrib = damping * col("score") / col(f"{source}_degree")
        return scored_edges.select(target, f"{target}_degree", contrib.alias("score"))

    def sum_scores(contribs: DataFrame) -> DataFrame:
        return contribs.groupBy(contribs.columns[:2]).agg(F.sum("score").alias("score"))

    scores = graph.members.select("member", "member_degree").join(
        base["member", "score"], "member"
    )
    state = LoopState("pagerank")
    scores = materialize(scores, "base")
    restart = scores.withColumn("score", (1 - damping) * col("score"))
    with (
        repeated_join(graph.edges, "member", "member_degree") as join_on_member,
        repeated_join(graph.edges, "group", "group_degree") as join_on_group,
    ):
        for rounds_left in reversed(range(steps // 2)):
            group_scores = sum_scores(
                compute_contribs(join_on_member(scores), "member", "group")
            )
            scores = sum_scores(
                compute_contribs(join_on_group(group_scores), "group", "member").union(
                    restart
                )
            )
            if rounds_left % _TRIPS_PER_SAVE == 0:
                scores = state.save(scores)
    return scores.select("member", "score")


def count_distinct_targets(sets: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Count the distinct targets across all members of each set.

    ``sets`` has the columns (set, member) and ``edges`` has (member, target); both must be
    deduplicated. Sets with no targets are omitted. A set's highest-degree member contributes only
    its count, and only the other members' additional targets are enumerated. This avoids expanding
    a hot member's edges for every set that contains it.
    """
    (set_id, member), target = sets.columns, edges.columns[1]
    degrees = edges.groupBy(member).agg(count("*").alias(name))
    set_members = materialize(spread_join(sets, degrees, member), "set-members")
    top = F.max(struct(name, col(member).alias("largest"))).alias("top")
    largest = materialize(
        set_members.groupBy(set_id).agg(top).select(set_id, "top.*"), "largest"
    )
    other_members = spread_join(set_members, largest.drop(name), set_id).filter(
        col(member) != col("largest")
    )
    n_edges = edges.count()
    n_expanded = set_members.agg(F.sum(name)).first()[0] or 0
    n_tasks = estimate_task_count(edges.sparkSession, max(n_edges, n_expanded // 2))

    # Salt each hot member's edges and replicate its set rows for every salt value.
    n_salts = coalesce(ceil(col(name) / SALT_ROWS), lit(1))
    hot_members = materialize_lookup_table(
        set_members.filter(n_salts > 1).select(member, name).distinct(), "hot-members"
    )
    salt = pmod(xxhash64(target), n_salts)
    salts = sequence(lit(0), n_salts - 1)
    salted_edges = spread_join(edges, hot_members, member, "left").select(
        member, target, salt.alias("_salt")
    )
    replicated = other_members.select(
        set_id, "largest", member, explode(salts).alias("_salt")
    )
    other_targets = (
        salted_edges.repartition(n_tasks, member, "_salt")
        .hint("shuffle_hash")
        .join(replicated.repartition(n_tasks, member, "_salt"), [member, "_salt"])
        .select(set_id, "largest", target)
        .repartition(n_tasks, "largest", target)
        .distinct()
    )
    largest_members = materialize_lookup_table(
        largest.select("largest").distinct(), "largest-members"
    )
    counted_targets = spread_join(
        edges.toDF("largest", target), largest_members, "largest", "left_semi"
    )
    counted_targets = counted_targets.repartition(n_tasks, "largest", target).hint(
        "shuffle_hash"
    )
    extra_targets = other_targets.join(
        counted_targets, ["largest", target], "left_anti"
    )
    return (
        extra_targets.select(set_id, lit(1).alias(name))
        .union(largest.select(set_id, name))
        .groupBy(set_id)
        .agg(F.sum(name).alias(name))
    )
