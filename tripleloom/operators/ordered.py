"""Skew-resistant window operations that avoid sending a large group to a single task.

A plain window sorts each group in one task. These operators instead range-partition the rows by
(group, order) into equal-sized blocks. Each block is scanned independently, and state from other
blocks comes from a summary with one row per group and block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tripleloom.workspace import materialize_lookup_table, materialize

Order = Sequence[str | Column]

SHORT_GROUP_ROWS = 100_000


def top_k(
    rows: DataFrame, by: Sequence[str], order: Order, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in column ``name``.

    For limits up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``k`` rows of a hot group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= k)


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add window columns computed over each group, sorted by ``order``.

    ``sums`` adds running sums that include the current row. ``previous`` adds the last non-null
    value before the current row, and ``following`` the next row's value, which must not be null.
    Both require an ascending order. By default, Spark picks the number of ``blocks`` by data size.
    """
    in_block = _block_window(by, order)
    cross_block = _cross_block_window(by)
    block_aggs, carry_exprs, output_cols = {}, {}, {}
    for name, value in (sums or {}).items():
        block_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(_preceding_frame(cross_block))
        output_cols[name] = F.sum(value).over(_cumulative_frame(in_block)) + coalesce(
            _carried(name), lit(0)
        )
    for name, value in (previous or {}).items():
        block_aggs[name] = max_by(value, when(value.isNotNull(), struct(*order)))
        carry_exprs[name] = last(name, ignorenulls=True).over(
            _preceding_frame(cross_block)
        )
        last_non_null = last(value, ignorenulls=True).over(_preceding_frame(in_block))
        output_cols[name] = coalesce(last_non_null, _carried(name))
    for name, value in (following or {}).items():
        block_aggs[name] = min_by(value, struct(*order))
        carry_exprs[name] = lead(name).over(cross_block)
        output_cols[name] = coalesce(lead(value).over(in_block), _carried(name))
    blocks_df = _with_carried_values(
        _materialize_blocks(rows, by, order, blocks), by, block_aggs, carry_exprs
    )
    return blocks_df.withColumns(output_cols).drop("_block", "_carried")


def carry_forward(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    previous: Mapping[str, Column],
    blocks: int | None = None,
) -> DataFrame:
    """Add ``previous`` values like `scan`, optimized for data where most groups are small.

    Small groups use a plain window; only large ones are split into blocks. ``by`` must be non-null.
    """
    rows = materialize(rows, "groups")
    preceding = _preceding_frame(Window.partitionBy(*by).orderBy(*order))
    previous_cols = {
        name: last(value, True).over(preceding) for name, value in previous.items()
    }
    group_sizes = rows.groupBy(*by).count()
    large_groups = materialize_lookup_table(
        group_sizes.filter(col("count") > SHORT_GROUP_ROWS).select(*by), "long-groups"
    )
    if large_groups.isEmpty():
        return rows.withColumns(previous_cols)
    large_group_rows = scan(
        rows.join(large_groups, list(by), "left_semi"),
        by,
        order,
        previous=previous,
        blocks=blocks,
    )
    return (
        rows.join(large_groups, list(by), "left_anti")
        .withColumns(previous_cols)
        .unionByName(large_group_rows)
    )


def with_bounded_window(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    name: str,
    value: Callable[[WindowSpec], Column],
    max_offset: int,
    blocks: int | None = None,
) -> DataFrame:
    """Add a window expression ``value`` that reads up to ``max_offset`` rows in either direction.

    Rows near a block boundary are recomputed in a second window over their group's boundary rows.
    """
    in_block = _block_window(by, order)
    in_group = Window.partitionBy(*by).orderBy(*order)

    def is_near_boundary(offset: int) -> Column:
        before, after = (
            shift("_block", offset).over(in_block) for shift in (lag, lead)
        )
        return before.isNull() | after.isNull()

    window_cols = {
        name: value(in_block),
        "_open": is_near_boundary(max_offset),
        "_seen": is_near_boundary(2 * max_offset),
    }
    blocks_df = materialize(
        _range_partition(rows, by, order, blocks).withColumns(window_cols), "nearby"
    )
    boundary_rows = (
        blocks_df.filter("_seen").withColumn(name, value(in_group)).filter("_open")
    )
    return (
        blocks_df.filter("NOT _open")
        .union(boundary_rows)
        .drop("_block", "_open", "_seen")
    )


def number_runs(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    value: str,
    name: str,
    blocks: int | None = None,
) -> DataFrame:
    """Number each group's runs of equal ``value`` (null-safe) from 1. ``order`` must ascend."""
    in_block = _block_window(by, order)
    cross_block = _cross_block_window(by)
    value_struct = struct(value)
    sort_key = struct(*order)
    numbered = (
        _materialize_blocks(rows, by, order, blocks)
        .withColumn(name, ~value_struct.eqNullSafe(lag(value_struct).over(in_block)))
        .withColumn(name, count_if(name).over(_cumulative_frame(in_block)))
    )
    block_aggs = {
        "n_runs": F.max(name),
        "first": min_by(value_struct, sort_key),
        "last": max_by(value_struct, sort_key),
    }
    continues_run = col("first").eqNullSafe(lag("last").over(cross_block))
    offset = F.sum("n_runs").over(_preceding_frame(cross_block)) - count_if(
        continues_run
    ).over(_cumulative_frame(cross_block))
    return (
        _with_carried_values(numbered, by, block_aggs, {"offset": offset})
        .withColumn(name, col(name) + coalesce(_carried("offset"), lit(0)))
        .drop("_block", "_carried")
    )


def _materialize_blocks(
    rows: DataFrame, by: Sequence[str], order: Order, blocks: int | None
) -> DataFrame:
    """Materialize ``rows`` with their block ID, because range boundaries are nondeterministic."""
    return materialize(_range_partition(rows, by, order, blocks), "blocks")


def _range_partition(
    rows: DataFrame, by: Sequence[str], order: Order, blocks: int | None
) -> DataFrame:
    partitioned = rows.repartitionByRange(*([blocks] if blocks else []), *by, *order)
    return partitioned.withColumn("_block", spark_partition_id())


def _with_carried_values(
    blocks_df: DataFrame,
    by: Sequence[str],
    block_aggs: Mapping[str, Column],
    carry_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``carry_exprs`` over the block aggregates and join them to multi-block groups.

    Only a block's first and last groups can span blocks, so only those are aggregated. This limits
    both broadcasts to two rows per block.
    """
    group_key = struct("_block", *by).alias("_group")
    boundary_rows = keyed_df = blocks_df.select("*", group_key)
    if by:
        first_and_last = array(F.min("_group"), F.max("_group")).alias("ends")
        boundary_groups = (
            keyed_df.groupBy("_block")
            .agg(first_and_last)
            .select(explode("ends").alias("_group"))
        )
        boundary_rows = keyed_df.join(broadcast(boundary_groups), "_group", "left_semi")
    spanning_groups = (
        boundary_rows.groupBy("_block", *by)
        .agg(*[value.alias(name) for name, value in block_aggs.items()])
        .select(
            group_key,
            struct(*[value.alias(name) for name, value in carry_exprs.items()]).alias(
                "_carried"
            ),
            count("*").over(Window.partitionBy(*by)).alias("n_blocks"),
        )
        .filter(col("n_blocks") > 1)
        .drop("n_blocks")
    )
    return keyed_df.join(broadcast(spanning_groups), "_group", "left").drop("_group")


def _carried(name: str) -> Column:
    return col("_carried")[name]


def _block_window(by: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy("_block", *by).orderBy(*order)


def _cross_block_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("_block")


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
