"""Resolve Turtle prefixed names against the preceding declarations in the same file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    instr,
    last,
    left,
    map_from_entries,
    struct,
    substr,
    try_element_at,
    when,
)


def prefix_of(name: Column) -> Column:
    """Return the prefix of a prefixed name, including the colon."""
    return left(name, instr(name, ":"))


def expand_prefixed_name(name: Column, namespaces: Column) -> Column:
    """Expand a prefixed name to an IRI, or null if its prefix is not in the ``namespaces`` map."""
    local_name = substr(name, instr(name, ":") + 1)
    return concat(try_element_at(namespaces, prefix_of(name)), local_name)


def namespaces_in_scope(
    prefix_usages: DataFrame, declarations: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and build a ``namespaces`` map of the bound prefixes each group uses.

    A ``scope`` identifies a section of a file in which no binding changes. Both inputs have
    ``prefix`` and the ``keys`` columns, which include ``file_path`` and ``scope``. A declaration
    also has a ``namespace``, and applies from its own scope onward. ``prefix_usages`` should be
    deduplicated.
    """
    prefix_window = Window.partitionBy("file_path", "prefix").orderBy("scope")
    binding = when(col("namespace").isNotNull(), struct("prefix", "namespace"))
    return (
        prefix_usages.unionByName(declarations, allowMissingColumns=True)
        .withColumn(
            "namespace", last("namespace", ignorenulls=True).over(prefix_window)
        )
        .groupBy(*keys)
        .agg(map_from_entries(collect_set(binding)).alias("namespaces"))
    )
