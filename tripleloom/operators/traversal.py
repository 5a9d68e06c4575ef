"""Graph reachability and connectivity using iterative joins over (``source``, ``target``) edges.

Each algorithm runs until convergence and checkpoints every iteration to the shared directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tripleloom.operators.joins import spread_join
from tripleloom.workspace import LoopState, materialize

# After this many iterations, a search tries path doubling to cover more hops per iteration.
_STEPS_BEFORE_DOUBLING = 10
# Paths are doubled only while their count stays within this multiple of the edge count or
# the minimum budget, whichever is larger.
_PATH_GROWTH_FACTOR = 4
_MIN_PATH_BUDGET = 2_000_000


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``source`` to every other reachable ``target``.

    Each iteration doubles the maximum path length, so a chain of n edges takes log n iterations.
    """
    state = LoopState("closure")
    paths = state.save(_one_hop_paths(edges))
    length = 1
    while not paths.filter(col("distance") == length).isEmpty():
        paths = state.save(_double_paths(paths, length))
        length = 2 * length
    return paths


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find each ``node`` reachable from ``origins`` using multi-source breadth-first search.

    ``distance`` is the minimum hop count, and ``origin`` is the smallest origin at that distance.
    """
    seeds = origins.select(
        "node", lit(0).alias("distance"), col("node").alias("origin")
    )
    frontier = materialize(seeds.distinct(), "reached")
    layers = [frontier]
    paths = materialize(_one_hop_paths(edges), "paths")
    stride = 1
    depth = 0
    max_paths = max(_PATH_GROWTH_FACTOR * paths.count(), _MIN_PATH_BUDGET)
    while not frontier.isEmpty():
        if len(layers) > _STEPS_BEFORE_DOUBLING:
            layers = [materialize(reduce(DataFrame.union, layers), "reached")]
            paths, stride = _increase_stride(paths, stride, layers[0], max_paths)
        sources = frontier.select(col("node").alias("source"), "origin")
        nearest = F.min(struct((col("distance") + depth).alias("distance"), "origin"))
        candidates = (
            spread_join(paths, sources, "source")
            .groupBy(col("target").alias("node"))
            .agg(nearest.alias("best"))
            .select("node", "best.*")
        )
        layer = materialize(
            candidates.join(reduce(DataFrame.union, layers), "node", "anti"), "reached"
        )
        layers.append(layer)
        depth += stride
        frontier = layer.filter(col("distance") == depth)
    return reduce(DataFrame.union, layers)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that node itself.

    Uses the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and long chains converge quickly.
    """
    state = LoopState("components")
    pointers = state.save(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("node"),
            least("source", "target").alias("parent"),
        )
        .distinct()
    )
    node = col("node")
    parent = col("parent")
    min_parent = col("lowest")

    def get_min_parents(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(node.alias(key)).agg(F.min("parent").alias("lowest"))

    while True:
        large_star = spread_join(
            pointers, get_min_parents(pointers, "parent"), "parent", "left"
        ).select(
            node,
            coalesce(min_parent, parent).alias("parent"),
            min_parent.isNotNull().alias("moved"),
        )
        pointers = state.save(
            spread_join(large_star, get_min_parents(large_star, "node"), "node")
            .select(
                when(parent == min_parent, node).otherwise(parent).alias("node"),
                min_parent.alias("parent"),
                (col("moved") | (parent != min_parent)).alias("moved"),
            )
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        if pointers.filter("moved").isEmpty():
            return pointers.select(node, parent.alias("component"))


def _one_hop_paths(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(col("source") != col("target"))
        .select("source", "target", lit(1).alias("distance"))
        .distinct()
    )


def _double_paths(paths: DataFrame, length: int) -> DataFrame:
    """Extend the shortest paths of up to ``length`` hops to those of up to ``2 * length`` hops.

    Any longer path starts with a shortest path of exactly ``length`` hops, so only those are
    extended.
    """
    prefixes = paths.filter(col("distance") == length).select(
        "source", col("target").alias("via")
    )
    extended_paths = (
        spread_join(prefixes, paths.withColumnRenamed("source", "via"), "via")
        .filter(col("source") != col("target"))
        .select("source", "target", (col("distance") + length).alias("distance"))
    )
    min_distance = F.min("distance").alias("distance")
    return (
        paths.unionByName(extended_paths).groupBy("source", "target").agg(min_distance)
    )


def _increase_stride(
    paths: DataFrame, stride: int, visited: DataFrame, max_paths: int
) -> tuple[DataFrame, int]:
    """Prune paths to visited nodes, then double the rest while they fit within ``max_paths``."""
    visited_targets = visited.select(col("node").alias("target"))
    state = LoopState("paths")
    paths = state.save(spread_join(paths, visited_targets, "target", "left_anti"))
    for _ in range(4):
        if _estimate_doubled_size(paths, stride) > max_paths:
            break
        paths = state.save(_double_paths(paths, stride))
        stride = 2 * stride
    return paths, stride


def _estimate_doubled_size(paths: DataFrame, length: int) -> float:
    """Estimate how many rows `_double_paths` would process, without running its self-join."""
    prefixes = paths.filter(col("distance") == length).groupBy(
        col("target").alias("source")
    )
    fanout = coalesce("n_heads", lit(0.0)) + 1
    size_df = (
        paths.groupBy("source")
        .count()
        .join(prefixes.agg(count("*").alias("n_heads")), "source", "left")
        .agg(F.sum(col("count") * fanout))
    )
    return size_df.first()[0] or 0
