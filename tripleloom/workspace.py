"""Scratch tables in the cluster's shared checkpoint directory.

Intermediate results that are reused across steps or iterations are written there as Parquet. This
survives executor loss, truncates lineage, and gives Spark accurate sizes for join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, count, lit
from pyspark.sql.types import StructType

from tripleloom import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_MAX_BYTES = 16 * 1024 * 1024
BROADCAST_MAX_ROWS = 1_000_000
_MAX_PARALLEL_STEPS = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Directories of the scratch tables created in the innermost `scratch_tables` block.
_SCRATCH_DIRS: ContextVar[list[str]] = ContextVar("scratch")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripleloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tripleloom/{label}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory at a unique path, with the same lifetime as a scratch table."""
    path = make_unique_path(spark, label)
    _SCRATCH_DIRS.get([]).append(path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    struct_type = (
        schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    )
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read zero or more Parquet directories with the given schema."""
    if not paths:
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(*map(files.escape_glob, paths))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored table."""
    rows.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_parquet(rows.sparkSession, rows.schema, path)


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once and store the result as a scratch table.

    The table is deleted when the enclosing `scratch_tables` block exits, or when the application
    ends if there is no such block.
    """
    return _store(rows, label, partition_by)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, **extra_metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the table with a dict of ``n_rows`` and ``extra_metrics``.

    Metrics are observed during the write, so they need no extra scan. Each must be of bounded size.
    """
    observation = Observation()
    metrics = [
        expr.alias(name)
        for name, expr in {"n_rows": count("*"), **extra_metrics}.items()
    ]
    table = materialize(rows.observe(observation, *metrics), label)
    return table, observation.get


def materialize_all(*tables: DataFrame, label: str) -> list[DataFrame]:
    """Materialize independent tables in parallel."""
    steps = [partial(materialize, table, label) for table in tables]
    return run_in_parallel(tables[0].sparkSession, *steps)


def materialize_with_cleanup(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the output of ``build_result`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_tables(spark):
        return outer_context.run(materialize, build_result(), label)


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows``, adding a broadcast hint if the table is within the byte and row limits."""
    table, path = _store(rows, label)
    can_broadcast = (
        files.get_size_bytes(rows.sparkSession, path) <= BROADCAST_MAX_BYTES
        and table.count() <= BROADCAST_MAX_ROWS
    )
    return broadcast(table) if can_broadcast else table


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    scratch_dirs: list[str] = []
    token = _SCRATCH_DIRS.set(scratch_dirs)
    try:
        yield
    finally:
        _SCRATCH_DIRS.reset(token)
        for path in scratch_dirs:
            _delete_scratch_dir(spark, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in this block as soon as that query ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class LoopState:
    """Checkpoints a loop's state to a scratch table. Saving a version deletes the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._folder: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the current version and return it."""
        previous_path = self._folder
        table, self._folder = _store(rows, self._label)
        if previous_path:
            _delete_scratch_dir(rows.sparkSession, previous_path)
        return table


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in parallel, so that small Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _store(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    path = create_scratch_dir(rows.sparkSession, label)
    return write_table(rows, path, partition_by), path


def _delete_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    """Delete a directory created by `create_scratch_dir` in this run."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)
