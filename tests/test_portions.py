"""Tests that large aggregations scale partition count with row count without changing results."""

from __future__ import annotations

import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_rows,
    timestamp_at,
    make_attempt_row,
    counting_work,
    settings,
    table,
)
from tripleloom.graph import changes
from tripleloom.operators import bipartite, portions
from tripleloom.sinks.commits import KeyedTable
from tripleloom.sources.tables import stream_table
from tripleloom.streaming.waiting import TimeToAnswer


@pytest.fixture
def size(spark, monkeypatch) -> int:
    """Return the subject count, setting ROWS_PER_TASK so each subject's three rows fill one task."""
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 3)
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def triples(spark, size) -> DataFrame:
    """Build triples linking each subject to the same object: twice via p in r1, once via q in r2."""
    predicate_releases = [("p", "r1"), ("p", "r1"), ("q", "r2")]
    records = [
        (f"s{i}", p, "hot", "iri", None, None, r)
        for i in range(size)
        for p, r in predicate_releases
    ]
    return table(spark, "mention_triples", records)


@pytest.fixture
def tasks_of(capsys):
    def get_partition_counts(df: DataFrame) -> list[int]:
        df.explain()
        return list(
            map(
                int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
            )
        )

    return get_partition_counts


@pytest.fixture
def stages_of(spark):
    """Return a function that lists the task count of each executed stage in a job group."""

    def get_task_counts(group_id: str) -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = map(
            tracker.getStageInfo,
            sorted({stage_id for job in jobs for stage_id in job.stageIds}),
        )
        return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]

    return get_task_counts


@pytest.fixture
def job_group(spark):
    """Yield the Spark job group ID assigned to jobs started directly by the test."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    yield group_id
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_count_distinct_targets_bounds_partition_size(
    spark, size, tasks_of, monkeypatch
):
    monkeypatch.setattr(bipartite, "SALT_ROWS", 4)
    targets = {"a": range(2 * size), "b": range(2 * size - 3, 3 * size - 3)}
    edges_df = table(
        spark, "member string, target int", [(m, t) for m in "ab" for t in targets[m]]
    )
    sets_df = table(
        spark, "set string, member string", [("both", "a"), ("both", "b"), ("one", "b")]
    )
    actual_df = bipartite.count_distinct_targets(sets_df, edges_df, "n")
    assert set(tasks_of(actual_df)) == {size}
    assert_rows(actual_df, [("both", 3 * size - 3), ("one", size)])


def test_release_diff_bounds_partition_size(triples, size, tasks_of):
    diff_df = changes.diff_consecutive_releases(triples)
    assert tasks_of(diff_df) == [size]
    counts_df = diff_df.groupBy("change_kind", "p").count()
    assert_rows(counts_df, [("removed", "p", size), ("added", "q", size)])


def test_keyed_table_deduplication_bounds_partition_size(
    spark, tmp_path, size, tasks_of
):
    keyed_table = KeyedTable(spark, str(tmp_path), "id long, value int", ["id"])
    for value in range(3):
        keyed_table.merge(spark.range(size).selectExpr("id", f"{value} AS value"))
    assert tasks_of(keyed_table.read()) == [size]
    assert_rows(keyed_table.read(), [(i, 2) for i in range(size)])


def test_row_count_estimate_avoids_file_scan_and_falls_back_to_count(spark, tmp_path):
    spark.range(50_000).selectExpr("xxhash64(id) AS id").write.parquet(
        f"{tmp_path}/ids"
    )
    parquet_df = spark.read.parquet(f"{tmp_path}/ids")
    with counting_work(spark) as metrics:
        assert 50_000 <= portions.estimate_row_count(parquet_df) < 100_000
    assert metrics["rows_read"] == 0
    assert portions.estimate_row_count(parquet_df.rdd.toDF(parquet_df.schema)) == 50_000


def test_wait_time_recomputation_scales_partitions_with_row_count(
    spark, tmp_path, size
):
    def create_stream(table_name: str, records: list[tuple]) -> DataFrame:
        table(spark, table_name, records).write.parquet(f"{tmp_path}/{table_name}")
        return stream_table(spark, f"{tmp_path}/{table_name}", table_name)

    # The harvested triples and service responses are synthetic.
    ids = range(3 * size)
    mentions = [
        ("s", "p", f"c{i}", "iri", None, None, "r1", timestamp_at(0)) for i in ids
    ]
    responses = [make_attempt_row(i, f"K{i}", i, 200, "{}") for i in ids]
    links_df = table(
        spark, "compound string, inchikey string", [(f"c{n}", f"K{n}") for n in ids]
    )
    inputs = (
        create_stream("mention_triples", mentions),
        create_stream("lookup_attempts", responses),
        links_df,
    )
    job = TimeToAnswer(spark, f"{tmp_path}/job")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        conf_before = spark.conf.getAll
        job.start(*inputs).awaitTermination()
        assert spark.conf.getAll == conf_before

    assert_rows(
        job.read(), [("r1", f"c{i}", timestamp_at(0), timestamp_at(i), i) for i in ids]
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("job/table/*/*.parquet")
    ]
    assert sum(rows_per_file) == len(ids)
    assert len(rows_per_file) >= size
