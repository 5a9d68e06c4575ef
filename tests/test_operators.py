"""Tests comparing the generic operators with built-in joins, window functions and brute force."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lead, lit

from tests.support import assert_rows, collect_rows, settings, table
from tripleloom.operators import joins, ordered, traversal
from tripleloom.operators.bipartite import (
    BipartiteGraph,
    count_distinct_targets,
    personalized_pagerank,
)
from tripleloom.operators.overlap import named_overlapping_pairs

EDGE_SCHEMA = "source int, target int"


@pytest.fixture(scope="module")
def skewed(spark):
    """Build two DataFrames with a third of their rows on key 0, plus null keys and duplicates."""
    rng = random.Random(1)

    def make_skewed_df(value_col: str):
        keys = [
            rng.choice([0, rng.randrange(30), rng.randrange(30)]) for _ in range(120)
        ]
        records = [(key, rng.randrange(50)) for key in [*keys, None, None]]
        return table(spark, f"key int, {value_col} int", records + records[:9])

    return make_skewed_df("left_value"), make_skewed_df("right_value")


@pytest.fixture(scope="module")
def memberships() -> set[tuple[str, str]]:
    """Build (group, member) pairs where one member is in most groups and one group has most members."""
    rng = random.Random(2)
    pairs = {(f"g{rng.randrange(40)}", f"m{rng.randrange(25)}") for _ in range(260)}
    pairs |= {(f"g{i}", "hot") for i in range(35)} | {
        ("wide", f"m{i}") for i in range(22)
    }
    return (
        pairs
        | {(group, "twin") for group, member in pairs if member == "m3"}
        | {("g", "alone")}
    )


@pytest.fixture(scope="module")
def graph(spark, memberships) -> BipartiteGraph:
    memberships_df = table(
        spark, "group string, member string", [*memberships, *memberships]
    )
    return BipartiteGraph.of(memberships_df, "group", "member")


def bfs_distances(edges: list[tuple], start) -> dict:
    """Return the distance from `start` to each reachable node using breadth-first search."""
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = (
            {target for source, target in edges if source in frontier}
            - distances.keys()
            - {None}
        )
        depth += 1
    return distances


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_builtin_join(skewed, how):
    left, right = skewed
    assert_rows(
        joins.spread_join(left, right, "key", how),
        collect_rows(left.join(right, "key", how)),
    )


def test_spread_join_rejects_mismatched_key_types(skewed):
    left, right = skewed
    with pytest.raises(TypeError):
        joins.spread_join(
            left, right.withColumn("key", col("key").cast("bigint")), "key"
        )


def test_spread_join_splits_skewed_key_between_aggregations(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) v"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        joins.spread_join(skewed_df, counts_df, "key")
        .groupBy("key")
        .agg(F.max("v"), F.max("count"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        assert len(joined_df.collect()) == 40_001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_builtin_join(skewed):
    left, right = skewed
    expected = collect_rows(left.join(right, "key"))
    assert_rows(joins.tiled_join(left, right, "key", side=7), expected)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_blockwise_scan_matches_window_functions(spark, by):
    rng = random.Random(3)
    keys = [None, "a", "hot", "hot", "hot", "z"]
    marks = [None] * 30 + [1, 2]
    records = [
        (rng.choice(keys), i, rng.randrange(9), rng.choice(marks)) for i in range(200)
    ]
    input_df = table(spark, "key string, place int, amount int, mark int", records)
    window = Window.partitionBy(*by).orderBy("place")
    expected_df = input_df.select(
        "*",
        F.sum("amount").over(window).alias("total"),
        last("mark", True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        lead("amount").over(window).alias("after"),
    )
    actual_df = ordered.scan(
        input_df,
        by,
        ["place"],
        sums={"total": col("amount")},
        previous={"before": col("mark")},
        following={"after": col("amount")},
        blocks=13,
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_runs_are_numbered_across_blocks(spark):
    values = ["a"] * 40 + [None] * 25 + ["a", "b", "b"] + ["a"] * 30
    records = [(key, i, value) for key in "xy" for i, value in enumerate(values)]
    numbered_df = ordered.number_runs(
        table(spark, "key string, place int, value string", records),
        ["key"],
        ["place"],
        "value",
        "run",
        blocks=11,
    )
    expected_runs = [1] * 40 + [2] * 25 + [3, 4, 4] + [5] * 30
    assert_rows(
        numbered_df, [(*record, expected_runs[record[1]]) for record in records]
    )


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(2, 0.0), (5, 0.0), (3, 0.3)])
def test_overlapping_pairs_match_brute_force(
    graph, memberships, min_shared, min_jaccard
):
    groups_by_member = defaultdict(set)
    for group, member in memberships:
        groups_by_member[member].add(group)
    expected = [
        (a, b, len(groups_a & groups_b), len(groups_a), len(groups_b))
        for (a, groups_a), (b, groups_b) in combinations(
            sorted(groups_by_member.items()), 2
        )
        if len(groups_a & groups_b)
        >= max(min_shared, min_jaccard * len(groups_a | groups_b))
    ]
    assert expected
    assert_rows(named_overlapping_pairs(graph, min_shared, min_jaccard), expected)


def test_count_distinct_targets_matches_set_union(spark, memberships):
    sets = {
        "one": ["m1"],
        "with hot": ["m1", "m2", "hot"],
        "twins": ["m3", "twin"],
        "none": ["?"],
    }
    actual_df = count_distinct_targets(
        table(
            spark, "set string, member string", [(s, m) for s in sets for m in sets[s]]
        ),
        table(spark, "group string, member string", memberships).select(
            "member", "group"
        ),
        "n",
    )
    counts = {
        name: len({g for g, m in memberships if m in members})
        for name, members in sets.items()
    }
    assert_rows(actual_df, [(name, count) for name, count in counts.items() if count])


def test_pagerank_matches_power_iteration(graph, memberships):
    nodes = sorted({node for pair in memberships for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for group, member in memberships:
        endpoints = nodes.index(group), nodes.index(member)
        adjacency[endpoints] = adjacency[endpoints[::-1]] = 1
    personalization = np.array([0.5 if node in ("m1", "m2") else 0.0 for node in nodes])
    scores = personalization
    for _ in range(6):
        scores = 0.15 * personalization + 0.85 * adjacency @ (
            scores / adjacency.sum(axis=0)
        )

    sources_df = graph.members.filter("member_name IN ('m1', 'm2')").withColumn(
        "score", lit(0.5)
    )
    actual_df = personalized_pagerank(
        graph, sources_df.select("member", "score"), steps=6
    )
    reachable = {member for _, member in memberships} - {"alone"}
    assert_rows(
        actual_df.join(graph.members, "member").select("member_name", "score"),
        [(member, float(scores[nodes.index(member)])) for member in reachable],
    )


def test_transitive_closure_finds_shortest_distances_in_cyclic_graph(spark):
    edges = [(i, i + 1) for i in range(20)] + [
        (3, 9),
        (3, 9),
        (14, 11),
        (5, 5),
        (7, None),
    ]
    expected = [
        (source, target, distance)
        for source in range(21)
        for target, distance in bfs_distances(edges, source).items()
        if distance
    ]
    assert_rows(
        traversal.transitive_closure(table(spark, EDGE_SCHEMA, edges)), expected
    )


def test_nearest_origins_on_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [
        (900, 3),
        (901, 3),
        (40, 70),
        (250, 20),
        (-1, 0),
    ]
    origins = [901, 900, 0, 950]
    expected = {}
    for origin in origins:
        for node, distance in bfs_distances(edges, origin).items():
            expected[node] = min(
                expected.get(node, (distance, origin)), (distance, origin)
            )
    actual_df = traversal.nearest_origins(
        table(spark, EDGE_SCHEMA, edges),
        table(spark, "node int", [(node_id,) for node_id in origins * 2]),
    )
    assert_rows(actual_df, [(node, *nearest) for node, nearest in expected.items()])


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, node) for node in range(200, 230)],
        (700, 700),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in (*range(201, 230), 500)
    ]
    assert_rows(
        traversal.connected_components(table(spark, EDGE_SCHEMA, edges)), expected
    )
