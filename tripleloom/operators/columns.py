"""Helpers for adding derived columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer, lit, transform


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every downstream filter
    on the column, so the same string could be parsed several times. Using a generator prevents
    this, because filters on its output are never pushed down past it.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, planning and evaluating ``expr`` once however often it is used."""
    return transform(array(expr), lambda x: func(x))[0]


def union_with_source(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables, keeping duplicates, and prepend ``source_col`` with the table name."""
    labelled_dfs = [
        df.select(lit(label).alias(source_col), "*") for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
