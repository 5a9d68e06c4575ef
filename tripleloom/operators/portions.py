"""Shuffle partition sizing by row count, to keep task size bounded as the input grows.

Spark sizes tasks by compressed bytes. IRIs compress so well that a single task can get millions of
them, and an aggregation on nearly unique keys holds them all in memory.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

ROWS_PER_TASK = 400_000
PORTION = "_portion"
# Approximate size of a row of IRIs in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 20
# Low estimate of the size of a row in a compressed file: the size of one timestamp.
_STORED_ROW_BYTES = 8
_SIZING = threading.RLock()


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and caps each task at about `ROWS_PER_TASK` rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count of ``df`` for `task_settings` from the size of its input files.

    If Spark's size estimate far exceeds what the input splits can hold, the plan is not a plain
    file scan, so fall back to an exact count.
    """
    n_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    if n_bytes > 2 * split_bytes * df.rdd.getNumPartitions():
        return df.count()
    return n_bytes // _STORED_ROW_BYTES


def task_settings(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return Spark settings that give scans and shuffles enough partitions for ``n_rows``.

    Unlike an explicit repartition, they let Spark coalesce small partitions and split skewed ones.
    """
    n_tasks = estimate_task_count(spark, n_rows)
    n_partitions = max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
        ),
    }


@contextmanager
def sized_for(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily apply `task_settings` to the queries that run in this context.

    A lock serializes threads, so that none mistakes another's overrides for the user's settings.
    """
    with _SIZING:
        settings = task_settings(spark, n_rows)
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def repartition_with_id(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and add the partition ID as the `PORTION` column.

    Grouping by that column plus any others needs no shuffle. This allows pre-aggregating a hot key
    to one row per partition before shuffling on that key.
    """
    partition_id = pmod(xxhash64(*keys), lit(n_partitions)).cast("int")
    return df.withColumn(PORTION, partition_id).repartitionById(n_partitions, PORTION)
