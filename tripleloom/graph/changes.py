"""Diff graph releases and rename predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.operators.joins import spread_join
from tripleloom.operators.portions import estimate_task_count
from tripleloom.workspace import materialize_lookup_table

ADDED = "added"
REMOVED = "removed"
KEPT = "kept"


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows of both tables with a ``change_kind`` of added, removed or kept."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    return combined.groupBy(*old.columns).agg(_change_kind())


def diff_consecutive_releases(triples: DataFrame) -> DataFrame:
    """Diff the triples of consecutive releases, ordered by name, in a single shuffle."""
    release = col("release_name")
    window = Window.orderBy("release_name")

    def build_diff_side(later: Column, earlier: Column, is_new: bool) -> Column:
        fields = (
            later.alias("later"),
            earlier.alias("earlier"),
            lit(is_new).alias("is_new"),
        )
        return when(later.isNotNull() & earlier.isNotNull(), struct(*fields))

    new_side = build_diff_side(release, lag(release).over(window), True)
    old_side = build_diff_side(lead(release).over(window), release, False)
    diff_sides = (
        triples.select(release)
        .distinct()
        .select(release, array(new_side, old_side).alias("roles"))
        .select(release, inline(array_compact("roles")))
    )
    partitioned = triples.repartition(
        estimate_task_count(triples.sparkSession, triples.count()), *TRIPLE_COLUMNS
    )
    return (
        spread_join(
            partitioned,
            materialize_lookup_table(diff_sides, "release-roles"),
            "release_name",
        )
        .groupBy("later", "earlier", *TRIPLE_COLUMNS)
        .agg(_change_kind())
        .filter(col("change_kind") != KEPT)
        .select("later", "earlier", "change_kind", *TRIPLE_COLUMNS)
        .withColumnsRenamed({"later": "release_name", "earlier": "previous_release"})
    )


def find_rekeyed_compounds(links: DataFrame, is_new: Column) -> DataFrame:
    """Return compounds whose ``old_keys`` and ``new_keys`` differ; ``is_new`` flags new links."""

    def collect_keys(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("inchikey"))))

    change_kind = (
        when(size("old_keys") == 0, ADDED)
        .when(size("new_keys") == 0, REMOVED)
        .otherwise("rekeyed")
    )
    return (
        links.groupBy("compound")
        .agg(
            collect_keys(~is_new).alias("old_keys"),
            collect_keys(is_new).alias("new_keys"),
        )
        .filter(col("old_keys") != col("new_keys"))
        .select("compound", change_kind.alias("change_kind"), "old_keys", "new_keys")
    )


def rename_predicate(triples: DataFrame, old: str, new: str) -> DataFrame:
    """Rename predicate ``old`` to ``new`` and deduplicate, adding ``n_rows`` and ``n_rewritten``."""
    is_old = col("p") == old
    return (
        triples.withColumns(
            {"rewritten": is_old, "p": when(is_old, new).otherwise(col("p"))}
        )
        .groupBy(*TRIPLE_COLUMNS)
        .agg(count("*").alias("n_rows"), count_if("rewritten").alias("n_rewritten"))
    )


def _change_kind() -> Column:
    kind = (
        when(bool_and("is_new"), ADDED).when(bool_or("is_new"), KEPT).otherwise(REMOVED)
    )
    return kind.alias("change_kind")
