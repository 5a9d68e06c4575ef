"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

TILE_SIDE = 256
SALT_ROWS = 10_000


def spread_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from the join's own shuffle and no
    downstream operator relies on that partitioning. Aggregating on the join key before or after
    the join therefore disables the split. Adding the key's hash to the join keys gives the join its
    own partitioning. It also speeds up the sort, because IRIs usually share a prefix.

    In outer, semi and anti joins only ``left`` is split, so ``right`` should have few rows per key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"the join keys {keys} must have the same types on both sides")
    key_hash = xxhash64(*keys)
    return (
        left.withColumn("_key_hash", key_hash)
        .join(right.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` occur in ``right``, which may have duplicates."""
    return spread_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``left`` whose ``keys`` do not occur in ``right``."""
    return spread_join(left, right.select(*keys).distinct(), keys, "left_anti")


@contextmanager
def repeated_join(
    edges: DataFrame, node: str, degree: str, edges_per_salt: int = SALT_ROWS
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node values to materialized ``edges``, for iterative algorithms.

    The edges are partitioned, sorted and cached once, so each join shuffles only the values. Both
    sides need the node's ``degree``, which sets its salt count: a hot node's edges are salted and
    its value is replicated per salt. Lost cache partitions are rebuilt from the materialized edges.
    """
    keys = [node, "_salt"]
    n_salts = ceil(col(degree) / edges_per_salt)
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("_salt", pmod(xxhash64(*edges.columns), n_salts)).drop(
        degree
    )
    cached_edges = (
        salted.repartition(n_partitions, *keys).sortWithinPartitions(*keys).persist()
    )

    def join(values: DataFrame) -> DataFrame:
        replicated = values.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
        return cached_edges.join(replicated.hint("merge"), keys).drop("_salt")

    try:
        # Populate the cache first, or the planner will not use its partitioning.
        cached_edges.count()
        yield join
    finally:
        cached_edges.unpersist()


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, side: int = TILE_SIDE
) -> DataFrame:
    """Inner-join on a many-to-many key that may be skewed on both sides.

    A hot key can have a small input but a huge cross product, which size-based skew detection
    misses. Each key's product is split into tiles of about ``side`` by ``side`` rows, distributed
    across tasks. Both inputs are read twice and should be materialized.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / side).alias(name))

    hot_keys = (
        count_buckets(left, "_n_left")
        .join(count_buckets(right, "_n_right"), key)
        .filter((col("_n_left") > 1) | (col("_n_right") > 1))
    )
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def get_bucket_count(axis: str) -> Column:
        return coalesce(col(f"_n{axis}"), lit(1))

    def assign_tiles(df: DataFrame, axis: str, other_axis: str) -> DataFrame:
        return (
            spread_join(df, hot_keys, key, "left")
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), get_bucket_count(axis)).alias(axis),
                explode(sequence(lit(0), get_bucket_count(other_axis) - 1)).alias(
                    other_axis
                ),
            )
            .repartition(n_partitions, key, "_left", "_right")
        )

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), [key, "_left", "_right"])
        .drop("_left", "_right")
    )
