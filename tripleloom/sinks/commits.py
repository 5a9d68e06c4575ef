"""Atomic commits for Parquet folders: readers see a write only once it is complete."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tripleloom import files
from tripleloom.operators.joins import semi_join
from tripleloom.operators.portions import estimate_task_count
from tripleloom.workspace import create_empty_table, read_parquet, create_scratch_dir

_NUM_BUCKETS = 1024
# Label prefix of a compacted commit: "since<N>" covers all versions from N through its own.
_SINCE = "since"


class Commit(NamedTuple):
    """A single completed write."""

    version: int
    label: str
    folder: str


class CommitLog:
    """A log of the completed writes under a folder. Supports one writer at a time.

    Each write goes to its own folder, and an empty marker file is created when it completes. An
    interrupted write has no marker, so readers never see it. Nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._made: set[Commit] = set()

    def newest_first(self) -> Iterator[Commit]:
        """Lazily yield the completed commits, newest first."""
        for name in files.iter_names_descending(self._spark, f"{self._folder}/commits"):
            version, label, _ = name.split("-")
            yield Commit(int(version), label, f"{self._folder}/{name}")

    def commits(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return sorted(self.newest_first())

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the log is empty."""
        return next((commit.version + 1 for commit in self.newest_first()), 0)

    @contextmanager
    def commit(self, label: str, version: int | None = None) -> Iterator[Commit]:
        """Yield a new commit to write to, and mark it complete unless the block raises."""
        version = self.next_version() if version is None else version
        name = f"{version:08d}-{label}-{uuid.uuid4().hex}"
        commit = Commit(version, label, f"{self._folder}/{name}")
        yield commit
        files.write_text_file(self._spark, self._marker(commit), "")
        self._made.add(commit)

    def expire(self, kept: Iterable[Commit]) -> None:
        """Delete this instance's commits except ``kept``. Those from earlier runs are retained."""
        for commit in self._made.difference(kept):
            for path in (self._marker(commit), commit.folder):
                file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)
            self._made.remove(commit)

    def _marker(self, commit: Commit) -> str:
        return f"{self._folder}/commits/{posixpath.basename(commit.folder)}"


class KeyedTable:
    """A merge-on-read table with one row per key. A batch's cost scales with the rows it touches.

    A merge appends only the changed rows, and a read keeps the latest change per key. Files are
    sorted by a hash bucket of the ``found_by`` columns (the keys by default), so a lookup skips the
    Parquet pages of all other buckets. Beyond ``compact_after`` live commits, the newest are
    compacted into one. A large old commit is included only once later commits add up to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._log = CommitLog(spark, folder)
        self._stored_schema = (
            f"{schema}, _bucket int, _version bigint, _deleted boolean"
        )
        self._types = create_empty_table(spark, schema).dtypes
        self._keys = list(keys)
        self._found_by = list(found_by or keys)
        self._compact_after = compact_after

    def has_version(self, version: int) -> bool:
        """Return whether this version, or a later one, has been committed."""
        return version < self._log.next_version()

    def in_session(self, spark: SparkSession) -> KeyedTable:
        """Return a handle to the same table that reads with another session's configuration."""
        table = copy(self)
        table._spark = spark
        return table

    def n_stored(self) -> int:
        """Return the maximum number of rows a read scans, including superseded rows."""
        commits = self._live_commits()
        return self._stored(commits).count() if commits else 0

    def buckets_touched(self) -> Column:
        """Return an aggregate that collects the distinct buckets of the ``found_by`` columns."""
        return collect_set(self._bucket())

    def read(
        self, matching: DataFrame | None = None, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``matching`` on ``found_by``.

        ``matching`` should be materialized, because it is read twice unless its precomputed
        `buckets_touched` are passed as ``buckets``.
        """
        commits = self._live_commits()
        rows = self._stored(commits)
        if matching is not None and commits:
            if buckets is None:
                buckets = matching.agg(self.buckets_touched()).first()[0]
            if len(buckets) < _NUM_BUCKETS:
                rows = rows.filter(
                    f"_bucket IN ({', '.join(map(str, buckets or [-1]))})"
                )
            rows = semi_join(rows, matching, *self._found_by)
        elif len(commits) > 1:
            rows = rows.repartition(
                estimate_task_count(self._spark, rows.count()), *self._keys
            )
        if len(commits) > 1:
            rows = self._latest(rows)
        return rows.filter(~col("_deleted")).select(*[name for name, _ in self._types])

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, which must have at most one row per key.

        Rows whose optional ``_deleted`` column is true delete their key instead. A stream passes
        its batch ID as ``version``, which makes replaying a batch idempotent.
        """
        if version is not None and self.has_version(version):
            return
        is_deleted = col("_deleted") if "_deleted" in changes.columns else lit(False)
        with self._log.commit("changes", version) as commit:
            changes.select(
                *[col(name).cast(data_type) for name, data_type in self._types],
                self._bucket().alias("_bucket"),
                lit(commit.version).cast("bigint").alias("_version"),
                is_deleted.alias("_deleted"),
            ).sortWithinPartitions("_bucket").write.parquet(commit.folder)
        if len(live_commits := self._live_commits()) > self._compact_after:
            self._compact(live_commits)

    def _compact(self, live_commits: list[Commit]) -> None:
        """Compact the newest commits, retaining them for active readers until the next compaction."""
        sizes = [
            files.get_size_bytes(self._spark, commit.folder) for commit in live_commits
        ]
        n_to_compact = 2
        while n_to_compact < len(live_commits) and sizes[n_to_compact] <= sum(
            sizes[:n_to_compact]
        ):
            n_to_compact += 1
        rows = self._latest(self._stored(live_commits[:n_to_compact]))
        start_version = (
            live_commits[n_to_compact].version + 1
            if n_to_compact < len(live_commits)
            else 0
        )
        if start_version == 0:
            rows = rows.filter(~col("_deleted"))
        with self._log.commit(
            f"{_SINCE}{start_version}", live_commits[0].version
        ) as commit:
            rows.repartition("_bucket").sortWithinPartitions("_bucket").write.parquet(
                commit.folder
            )
        self._log.expire(kept=[*live_commits, commit])

    def _bucket(self) -> Column:
        types = dict(self._types)
        hashed = xxhash64(*[col(name).cast(types[name]) for name in self._found_by])
        return pmod(hashed, lit(_NUM_BUCKETS)).cast("int")

    def _stored(self, commits: Sequence[Commit]) -> DataFrame:
        return read_parquet(
            self._spark, self._stored_schema, *[commit.folder for commit in commits]
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _live_commits(self) -> list[Commit]:
        """Return the commits not superseded by a compaction, newest first."""
        live_commits, covered_from = [], None
        for commit in self._log.newest_first():
            if covered_from is None or commit.version < covered_from:
                live_commits.append(commit)
                _, is_compacted, start_version = commit.label.partition(_SINCE)
                covered_from = int(start_version) if is_compacted else commit.version
            if covered_from == 0:
                break
        return live_commits


def stored_index(rows: DataFrame, *found_by: str) -> KeyedTable:
    """Index ``rows``, which must be distinct, in a scratch table for lookups on ``found_by``."""
    spark = rows.sparkSession
    schema = ", ".join(map(" ".join, rows.dtypes))
    index = KeyedTable(
        spark, create_scratch_dir(spark, "index"), schema, rows.columns, found_by
    )
    index.merge(rows)
    return index
