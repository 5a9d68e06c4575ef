"""Time from compound harvest to classification, computed from the mention and request streams."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from tripleloom.functions.replies import OK
from tripleloom.functions.times import MICROS_PER_SECOND
from tripleloom.graph.relations import mentions
from tripleloom.lookup.attempts import parse_attempts
from tripleloom.operators.joins import spread_join
from tripleloom.operators.ordered import scan
from tripleloom.operators.portions import estimate_row_count, sized_for, task_settings
from tripleloom.sinks.commits import KeyedTable, stored_index
from tripleloom.streaming.job import TableJob
from tripleloom.workspace import materialize, materialize_with_metrics, run_in_parallel

_ANSWER_COLUMNS = ("inchikey", "answered_at")


class TimeToAnswer(TableJob):
    """Tracks the first harvest and the first subsequent answer for each release and compound.

    A stream-stream join cannot do this: without a watermark it emits no unmatched rows, and a late
    mention moves the start of the interval. Instead, both streams are unioned into one query, which
    stores all answer timestamps and recomputes only the compounds affected by each batch.
    """

    HORIZON = timedelta(days=28)
    SCHEMA = "release_name string, compound string, first_seen timestamp, answered_at timestamp"
    KEYS = ("release_name", "compound")
    FOUND_BY = ("compound",)

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        super().__init__(spark, path, interval)
        schema = "inchikey string, answered_at timestamp"
        self._answers = KeyedTable(
            spark, f"{path}/answers", schema, _ANSWER_COLUMNS, ["inchikey"]
        )

    def start(
        self, mention_triples: DataFrame, request_log: DataFrame, links: DataFrame
    ) -> StreamingQuery:
        """Start the query over the mention and request log streams; ``links`` is a static table."""
        harvests = mentions(mention_triples).select(
            *self.KEYS, col("harvested_at").alias("first_seen")
        )
        answers = parse_attempts(request_log).filter(col("kind") == OK)
        events = harvests.dropna().unionByName(
            answers.select("inchikey", col("requested_at").alias("answered_at")),
            allowMissingColumns=True,
        )
        n_links = links.count()
        with sized_for(self.spark, n_links):
            links = materialize(
                links.select("compound", "inchikey").distinct(), "links"
            )
            index_builders = [
                partial(stored_index, links, column) for column in links.columns
            ]
            indexes = run_in_parallel(self.spark, *index_builders)
        return self._merge_batches(events, partial(self._recompute, indexes, n_links))

    def read(self) -> DataFrame:
        """Return the current table with ``wait_seconds`` from harvest to answer, rounded down."""
        wait_micros = unix_micros("answered_at") - unix_micros("first_seen")
        return (
            super()
            .read()
            .withColumn("wait_seconds", floor(wait_micros / MICROS_PER_SECOND))
        )

    def _recompute(
        self, indexes: list[KeyedTable], n_links: int, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        # Each streaming query has its own session, so these settings do not affect other queries.
        session = batch.sparkSession
        links_by_compound, links_by_key, table, answers = (
            keyed_table.in_session(session)
            for keyed_table in (*indexes, self.table, self._answers)
        )

        def apply_task_settings(n_rows: int) -> None:
            for name, value in task_settings(self.spark, n_rows).items():
                session.conf.set(name, value)

        def materialize_with_buckets(
            lookup_table: KeyedTable, rows: DataFrame, label: str
        ) -> tuple[DataFrame, dict]:
            return materialize_with_metrics(
                rows, label, buckets=lookup_table.buckets_touched()
            )

        apply_task_settings(estimate_row_count(batch))
        first_seen = F.min("first_seen").alias("first_seen")
        deduplicated = batch.groupBy(*self.KEYS, *_ANSWER_COLUMNS).agg(first_seen)
        events, event_metrics = materialize_with_buckets(
            links_by_key, deduplicated, "events"
        )
        harvests = events.select(*self.KEYS, "first_seen").dropna()
        new_answers = events.select(*_ANSWER_COLUMNS).dropna()

        def find_affected_harvests() -> tuple[DataFrame, dict]:
            answered = links_by_key.read(new_answers, event_metrics["buckets"]).select(
                "compound"
            )
            compounds = answered.union(harvests.select("compound"))
            # The table and this index are both bucketed by compound, so they share bucket IDs.
            affected_compounds, compound_metrics = materialize_with_buckets(
                links_by_compound, compounds, "touched"
            )
            stored = table.read(affected_compounds, compound_metrics["buckets"]).select(
                harvests.columns
            )
            first_harvests = stored.union(harvests).groupBy(*self.KEYS).agg(first_seen)
            compound_keys = links_by_compound.read(
                affected_compounds, compound_metrics["buckets"]
            )
            return materialize_with_buckets(
                answers,
                spread_join(first_harvests, compound_keys, "compound", "left"),
                "waiting",
            )

        apply_task_settings(event_metrics["n_rows"] + n_links + table.n_stored())
        upsert_answers = partial(self._answers.merge, new_answers, batch_id)
        (affected_harvests, harvest_metrics), _ = run_in_parallel(
            self.spark, find_affected_harvests, upsert_answers
        )
        apply_task_settings(harvest_metrics["n_rows"] + answers.n_stored())
        return self._first_answers(
            affected_harvests,
            answers.read(affected_harvests, harvest_metrics["buckets"]),
        )

    def _first_answers(self, harvests: DataFrame, answers: DataFrame) -> DataFrame:
        """As-of join each harvest to its next answer by scanning each key's events newest first."""
        timeline = harvests.unionByName(answers, allowMissingColumns=True).withColumns(
            {
                "age": -unix_micros(coalesce("first_seen", "answered_at")),
                "is_harvest": col("first_seen").isNotNull(),
            }
        )
        wait_micros = unix_micros("next_answer") - unix_micros("first_seen")
        answer_within_horizon = when(
            wait_micros <= self.HORIZON // timedelta(microseconds=1), col("next_answer")
        )
        fill_columns = {"next_answer": col("answered_at")}
        return (
            scan(timeline, ["inchikey"], ["age", "is_harvest"], previous=fill_columns)
            .filter("is_harvest")
            .groupBy(*self.KEYS, "first_seen")
            .agg(F.min(answer_within_horizon).alias("answered_at"))
        )
