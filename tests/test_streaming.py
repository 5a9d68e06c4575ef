"""Tests for the streaming jobs, restarted for each batch of synthetic late and duplicate rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    answer,
    create_arrow_table,
    assert_rows,
    timestamp_at,
    make_attempt_row,
    iri,
    table,
    write_files,
)
from tripleloom import cli
from tripleloom.catalog.layout import Layout
from tripleloom.sinks.commits import KeyedTable
from tripleloom.sources.tables import stream_table
from tripleloom.sources.text import stream_lines
from tripleloom.streaming.harvest import CompoundRegistry, MentionIngest
from tripleloom.streaming.replies import (
    ClassTriplePublisher,
    OutcomeTracker,
    RetrySessions,
    ServiceHealth,
)
from tripleloom.streaming.waiting import TimeToAnswer

SECONDS_PER_DAY = 86_400


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends a file to a table's source directory and returns its stream."""

    def append_rows(table_name: str, *records: tuple):
        source_dir: Path = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(table_name, records),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return stream_table(spark, str(source_dir), table_name)

    return append_rows


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that restarts a job from its checkpoint and processes all available data."""

    def restart_job(job_class, *inputs):
        job = job_class(spark, f"{tmp_path}/job")
        job.start(*inputs).awaitTermination()
        return job

    return restart_job


def make_mention_row(
    publication: str, compound: str, seconds: float | None, kind: str = "iri"
) -> tuple:
    harvested_at = None if seconds is None else timestamp_at(seconds)
    return publication, "p", compound, kind, None, None, "r1", harvested_at


def test_mentions_are_deduplicated_per_release(spark, tmp_path, run):
    def ingest_files(texts: dict[str, str]):
        write_files(tmp_path / "store/lit/PMID_CID", texts)
        layout = Layout(root=f"file:{tmp_path}/store")
        return run(MentionIngest, stream_lines(spark, layout.mentions), layout)

    ingest_files(
        {"r1/pmid_cid.ttl/part-0": '<a> <p> <x> .\n<a> <p> "text" .\nbroken\n'}
    )
    job = ingest_files(
        {
            "r1/pmid_cid.ttl/part-1": "<a> <other> <x> .\n_:b <p> <x> .\n",
            "r2/pmid_cid.ttl/part-0": "<a> <p> <x> .\n",
            "r2/notes.txt": "<ignored> <p> <x> .\n",
        }
    )
    assert_rows(job.read(), [("r1", "a", "x"), ("r1", "_:b", "x"), ("r2", "a", "x")])
    assert_rows(job.quarantine().select("line_text"), [("broken",)])


def test_late_mention_updates_first_seen(deliver, run):
    initial_rows = [
        make_mention_row("b", "x", 50 * SECONDS_PER_DAY),
        make_mention_row("a", "timeless", None),
    ]
    run(CompoundRegistry, deliver("mention_triples", *initial_rows))
    late_rows = [
        make_mention_row("d", "x", 0),
        make_mention_row("c", "x", 0),
        make_mention_row("a", "x", None),
        initial_rows[0],
    ]
    job = run(
        CompoundRegistry,
        deliver(
            "mention_triples", *late_rows, make_mention_row("a", "x", 0, "literal")
        ),
    )
    assert_rows(
        job.read(),
        [
            ("x", timestamp_at(0), timestamp_at(50 * SECONDS_PER_DAY), "c", 5),
            ("timeless", None, None, None, 1),
        ],
    )


def test_out_of_order_attempts_update_outcome(deliver, run):
    initial_rows = [
        make_attempt_row(20, "a", 100, 200, answer("A")),
        make_attempt_row(21, "b", 100, 200, answer("B")),
    ]
    job = run(
        OutcomeTracker,
        deliver("lookup_attempts", *initial_rows, make_attempt_row(22, "c", 0)),
    )
    assert_rows(
        job.read(),
        [("a", "ok", 1, "A"), ("b", "ok", 1, "B"), ("c", "pending", 1, None)],
    )
    late_rows = [make_attempt_row(i, "a", i) for i in range(11)] + [
        make_attempt_row(30, "b", 0),
        make_attempt_row(22, "c", 0),
    ]
    job = run(OutcomeTracker, deliver("lookup_attempts", *late_rows, *initial_rows))
    assert_rows(
        job.read(),
        [("a", "exhausted", 11, None), ("b", "ok", 2, "B"), ("c", "pending", 1, None)],
    )


def test_late_attempt_merges_two_sessions(deliver, run):
    initial_rows = [
        make_attempt_row(1, "a", 0),
        make_attempt_row(2, "a", 120, 404),
        make_attempt_row(3, "a", 180.001),
    ]
    assert (
        run(RetrySessions, deliver("lookup_attempts", *initial_rows)).read().count()
        == 3
    )
    job = run(
        RetrySessions,
        deliver("lookup_attempts", make_attempt_row(4, "a", 60), initial_rows[0]),
    )
    assert_rows(
        job.read(),
        [
            ("a", timestamp_at(0), timestamp_at(120), 3, 2, "not_found"),
            ("a", timestamp_at(180.001), timestamp_at(180.001), 1, 1, "failed"),
        ],
    )


@pytest.mark.parametrize("merged_before_the_crash", [False, True])
def test_batch_replayed_after_crash_is_counted_once(
    deliver, run, monkeypatch, merged_before_the_crash
):
    original_merge = KeyedTable.merge

    def failing_merge(*args) -> None:
        if merged_before_the_crash:
            original_merge(*args)
        raise OSError("made up for the test")

    first_attempt = make_attempt_row(1, "a", 0, 429, latency_ms=None)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(KeyedTable, "merge", failing_merge)
        run(ServiceHealth, deliver("lookup_attempts", first_attempt))
    job = run(
        ServiceHealth,
        deliver(
            "lookup_attempts", first_attempt, make_attempt_row(2, "a", 900, 200, "{}")
        ),
    )
    assert_rows(
        job.read(),
        [
            (timestamp_at(-2700), 1, 0, 0, 1, 1, None),
            *[
                (timestamp_at(start), 2, 1, 0, 1, 1, 100.0)
                for start in (-1800, -900, 0)
            ],
            (timestamp_at(900), 1, 1, 0, 0, 0, 100.0),
        ],
    )


def test_each_class_triple_is_published_once(spark, deliver, run):
    links = table(
        spark, "cid string, inchikey string", [("C1", "a"), ("C1", "b"), ("C1", "b")]
    )
    initial_rows = [
        make_attempt_row(1, "a", 0, 200, answer("A", "B", "B")),
        make_attempt_row(2, "free", 0, 200, answer("F")),
    ]
    run(ClassTriplePublisher, deliver("lookup_attempts", *initial_rows), links)
    new_rows = [
        make_attempt_row(3, "b", 1, 200, answer("A")),
        make_attempt_row(4, "a", 2, 200, answer("CHEMONTID:1")),
    ]
    job = run(ClassTriplePublisher, deliver("lookup_attempts", *new_rows), links)
    subject_predicate = iri("compound:C1"), iri("rdf:type")
    assert_rows(
        job.read(),
        [
            ("direct_parent", *subject_predicate, "A"),
            ("direct_parent", *subject_predicate, iri("obo:CHEMONTID_1")),
            ("alternative_parents", *subject_predicate, "B"),
        ],
    )


def test_time_to_answer_is_independent_of_stream_arrival_order(spark, deliver, run):
    links = table(
        spark, "compound string, inchikey string", [(key, key.upper()) for key in "abc"]
    )

    def make_success_row(attempt_id: int, key: str, seconds: float) -> tuple:
        return make_attempt_row(attempt_id, key, seconds, 200, "{}")

    run(
        TimeToAnswer,
        deliver(
            "mention_triples",
            make_mention_row("p", "a", 100),
            make_mention_row("p", "b", 0),
            make_mention_row("p", "z", 0),
        ),
        deliver(
            "lookup_attempts",
            make_success_row(1, "A", 50.9),
            make_success_row(2, "A", 200),
            make_success_row(3, "C", 5),
        ),
        links,
    )
    job = run(
        TimeToAnswer,
        deliver(
            "mention_triples",
            make_mention_row("q", "a", 10),
            make_mention_row("q", "c", 5),
            make_mention_row("q", "n", None),
        ),
        deliver(
            "lookup_attempts",
            make_success_row(4, "B", 28 * SECONDS_PER_DAY),
            make_attempt_row(5, "B", 1),
        ),
        links,
    )
    assert_rows(
        job.read().drop("release_name"),
        [
            ("a", timestamp_at(10), timestamp_at(50.9), 40),
            (
                "b",
                timestamp_at(0),
                timestamp_at(28 * SECONDS_PER_DAY),
                28 * SECONDS_PER_DAY,
            ),
            ("c", timestamp_at(5), timestamp_at(5), 0),
            ("z", timestamp_at(0), None, None),
        ],
    )


def test_time_to_answer_scans_each_batch_once_regardless_of_content(
    spark, tmp_path, deliver
):
    def make_mention(compound: str | None, seconds: int | None) -> tuple:
        return (
            "s",
            "p",
            compound,
            "iri",
            None,
            None,
            "r1",
            None if seconds is None else timestamp_at(seconds),
        )

    links = table(
        spark, "compound string, inchikey string", [("c", "K"), ("c", "K"), ("d", None)]
    )
    replies = [make_attempt_row(1, "K", 9, 200, "{}")] * 2 + [
        make_attempt_row(2, None, 7, 200, "{}")
    ]
    batches = [
        ([make_mention("c", None)], []),
        (
            [
                make_mention("c", 5),
                make_mention("c", 5),
                make_mention("d", 1),
                make_mention(None, 2),
            ],
            [],
        ),
        ([], replies),
        ([make_mention("d", None)], []),
    ]
    for mention_rows, attempt_rows in batches:
        job = TimeToAnswer(spark, f"{tmp_path}/job")
        streams = deliver("mention_triples", *mention_rows), deliver(
            "lookup_attempts", *attempt_rows
        )
        query = job.start(*streams, links)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) <= len(
            mention_rows + attempt_rows
        )
    assert_rows(
        job.read(),
        [
            ("r1", "c", timestamp_at(5), timestamp_at(9), 4),
            ("r1", "d", timestamp_at(1), None, None),
        ],
    )


def test_cli_follow_processes_appended_rows(spark, tmp_path, deliver):
    for row in (
        make_attempt_row(1, "K", 0),
        make_attempt_row(2, "K", 10, 200, answer("C")),
    ):
        deliver("lookup_attempts", row)
        cli.main(
            [
                "follow",
                "outcomes",
                "--data-dir",
                str(tmp_path),
                "--output",
                f"{tmp_path}/job",
            ]
        )
    assert_rows(OutcomeTracker(spark, f"{tmp_path}/job").read(), [("K", "ok", 2, "C")])


def test_duplicate_rows_are_dropped_before_reaching_state_store(
    spark, tmp_path, deliver
):
    attempt_stream = deliver(
        "lookup_attempts",
        *[make_attempt_row(1, "K", 0)] * 5_000,
        make_attempt_row(2, "K", 0),
    )
    job = ServiceHealth(spark, f"{tmp_path}/job")
    query = job.start(attempt_stream)
    query.awaitTermination()
    operator_metrics = [
        operator.customMetrics for operator in query.recentProgress[0].stateOperators
    ]
    assert [metrics["numDroppedDuplicateRows"] for metrics in operator_metrics[1:]] == [
        0
    ]
    assert_rows(job.read().select("n_attempts"), [(2,)] * 4)


def test_sessions_span_days_and_batch_rewrites_only_affected_days(spark, deliver, run):
    continuous_rows = [
        make_attempt_row(i, "hot", 60 * i) for i in range(1, 3 * SECONDS_PER_DAY // 60)
    ]
    boundary_rows = [
        make_attempt_row(-1, "hot", 4 * SECONDS_PER_DAY - 60),
        make_attempt_row(-2, "hot", 4 * SECONDS_PER_DAY),
    ]
    run(RetrySessions, deliver("lookup_attempts", *continuous_rows, *boundary_rows))
    job = run(RetrySessions, deliver("lookup_attempts", make_attempt_row(0, "hot", 0)))
    assert_rows(
        job.read().select("started_at", "ended_at", "n_attempts"),
        [
            (timestamp_at(0), timestamp_at(3 * SECONDS_PER_DAY - 60), 4320),
            (
                timestamp_at(4 * SECONDS_PER_DAY - 60),
                timestamp_at(4 * SECONDS_PER_DAY),
                2,
            ),
        ],
    )
    (second_commit,) = Path(job.folder).glob("table/00000001-*")
    assert_rows(
        spark.read.parquet(str(second_commit)).select("n_attempts"), [(1440,)] * 2
    )


def test_class_state_size_is_independent_of_compounds_per_key(spark, tmp_path, deliver):
    links = spark.range(3000).selectExpr("string(id) AS cid", "'K' AS inchikey")
    job = ClassTriplePublisher(spark, f"{tmp_path}/job")
    query = job.start(
        deliver("lookup_attempts", make_attempt_row(1, "K", 0, 200, answer("A", "B"))),
        links,
    )
    query.awaitTermination()
    assert [
        operator.numRowsUpdated for operator in query.recentProgress[0].stateOperators
    ] == [2]
    assert job.read().count() == 6000
