"""Exact set-overlap join that finds pairs of members with many groups in common.

A self-join on group would be quadratic in the size of the largest groups. This module uses prefix
filtering instead (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
Cleaning", 2006). If a member needs t shared groups, its t - 1 largest groups form its *tail* and
the rest its *prefix*. Every qualifying pair shares a group that is in both prefixes, so candidates
are generated from prefixes only, and a very large group yields almost none. The tails are then
joined back to complete each candidate's overlap count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tripleloom.operators.bipartite import BipartiteGraph
from tripleloom.operators.joins import spread_join, tiled_join
from tripleloom.operators.ordered import scan, top_k
from tripleloom.workspace import materialize

# Tolerance that prevents floating-point error from tightening a bound.
_EPSILON = 1e-6


def overlapping_pairs(
    graph: BipartiteGraph, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Find all member pairs that share at least ``min_shared`` groups and meet ``min_jaccard``.

    Returns one row per pair of members ``a`` and ``b``, with their shared group count
    ``n_shared`` and their individual group counts ``n_a`` and ``n_b``.
    """
    if min_shared < 2:
        raise ValueError(
            "with fewer than two shared groups, every pair in a group would qualify"
        )
    edges = graph.edges.filter(col("member_degree") >= min_shared)
    tails = materialize(_tail_edges(edges, min_shared, min_jaccard), "tails")
    n_shared = col("n_shared")
    n_a = col("n_a")
    n_b = col("n_b")

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (
            overlap / (n_a + n_b - overlap) >= min_jaccard
        )

    max_overlap = least(n_shared + _tail_length(n_a, min_shared, min_jaccard), n_a, n_b)
    candidates = (
        _generate_candidate_pairs(edges, tails)
        .filter(meets_thresholds(least(n_a, n_b)))
        .groupBy("a", "b", "n_a", "n_b")
        .agg(count("*").alias("n_shared"))
        .filter(meets_thresholds(max_overlap))
    )
    candidate_tails = spread_join(
        candidates, tails.select(col("member").alias("a"), "group"), "a"
    )
    b_edges = edges.select(col("member").alias("b"), "group", lit(1).alias("found"))
    return (
        spread_join(candidate_tails, b_edges, ["b", "group"], "left")
        .filter(col("found").isNotNull() | meets_thresholds(n_shared))
        .groupBy("a", "b", "n_a", "n_b")
        .agg((F.max(n_shared) + count("found")).alias("n_shared"))
        .filter(meets_thresholds(n_shared))
    )


def named_overlapping_pairs(
    graph: BipartiteGraph, min_shared: int, min_jaccard: float = 0.0
) -> DataFrame:
    """Return `overlapping_pairs` with names instead of IDs, where ``member_a`` < ``member_b``."""
    pairs = overlapping_pairs(graph, min_shared, min_jaccard)
    for side in "ab":
        names = graph.members.select("member", "member_name").toDF(side, f"name_{side}")
        pairs = spread_join(pairs, names, side)
    is_ordered = col("name_a") < col("name_b")
    return pairs.select(
        least("name_a", "name_b").alias("member_a"),
        greatest("name_a", "name_b").alias("member_b"),
        "n_shared",
        when(is_ordered, col("n_a")).otherwise(col("n_b")).alias("n_a"),
        when(is_ordered, col("n_b")).otherwise(col("n_a")).alias("n_b"),
    )


def _tail_length(degree: Column, min_shared: int, min_jaccard: float) -> Column:
    return greatest(lit(min_shared), ceil(degree * min_jaccard - _EPSILON)) - 1


def _tail_edges(edges: DataFrame, min_shared: int, min_jaccard: float) -> DataFrame:
    """Return the edges from each member to its largest groups (its tail)."""
    largest_first = [desc("group_degree"), desc("group")]
    if not min_jaccard:
        return top_k(edges, ["member"], largest_first, min_shared - 1, "place")
    ranked = scan(edges, ["member"], largest_first, sums={"place": lit(1)})
    return ranked.filter(
        col("place") <= _tail_length(col("member_degree"), min_shared, min_jaccard)
    )


def _generate_candidate_pairs(edges: DataFrame, tails: DataFrame) -> DataFrame:
    """Return one row for each member pair and each group that is in both of their prefixes.

    ``a`` is the member whose tail starts at the smaller group, so all remaining shared groups are
    in the tail of ``a``.
    """
    sort_key = struct("group_degree", "group")
    cutoffs = tails.groupBy("member").agg(F.min(sort_key).alias("cut"))
    shared_edges = spread_join(edges.filter(col("group_degree") > 1), cutoffs, "member")
    prefixes = materialize(
        shared_edges.filter(sort_key < col("cut")).select(
            "group", "member", "member_degree", "cut"
        ),
        "prefixes",
    )
    cutoff_a = col("cut_a")
    cutoff_b = col("cut_b")
    return tiled_join(
        prefixes.toDF("group", "a", "n_a", "cut_a"),
        prefixes.toDF("group", "b", "n_b", "cut_b"),
        "group",
    ).filter((cutoff_a < cutoff_b) | ((cutoff_a == cutoff_b) & (col("a") < col("b"))))
