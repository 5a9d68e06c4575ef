"""Streaming jobs over the service's request log, with late, duplicate and out-of-order rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tripleloom.classes.graphs import explode_parent_classes
from tripleloom.functions.identifiers import class_iri, mint_iri
from tripleloom.functions.replies import FAILED, RESPONSE_KINDS
from tripleloom.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index
from tripleloom.lookup import attempts
from tripleloom.lookup.attempts import ATTEMPT_ORDER, PARENTS
from tripleloom.operators.joins import spread_join, tiled_join
from tripleloom.sinks.commits import KeyedTable, stored_index
from tripleloom.streaming.job import TableJob
from tripleloom.streaming.repeats import deduplicate_stream
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize

_HTTP_TOO_MANY_REQUESTS = 429


class OutcomeTracker(TableJob):
    """Maintains each key's lookup outcome, updating it when an earlier attempt arrives late.

    Each row also stores the key's counted attempts (at most 11). No other past attempt can affect
    the outcome.
    """

    SCHEMA = (
        "inchikey string, outcome string, tries int, direct_parent string, attempts array<struct<"
        "requested_at: timestamp, attempt_id: bigint, kind: string, direct_parent: string>>"
    )
    KEYS = ("inchikey",)

    def start(self, request_log: DataFrame) -> StreamingQuery:
        """Start the streaming query over the request log."""
        return self._merge_batches(
            attempts.parse_attempts(request_log, "direct_parent"), self._settle
        )

    def read(self) -> DataFrame:
        """Return each key's ``outcome``, number of ``tries`` and ``direct_parent``."""
        return super().read().drop("attempts")

    def _settle(self, batch: DataFrame, _: int) -> DataFrame:
        new_attempts = materialize(batch, "attempts")
        stored = self.table.read(matching=new_attempts.select("inchikey"))
        all_attempts = new_attempts.unionByName(
            stored.select("inchikey", inline("attempts"))
        ).distinct()
        sorted_attempts = sort_array(
            collect_list(struct(*ATTEMPT_ORDER, "kind", "direct_parent"))
        )
        last_attempt = element_at("attempts", -1)
        n_tries = size("attempts")
        return (
            attempts.tries(all_attempts)
            .groupBy("inchikey")
            .agg(sorted_attempts.alias("attempts"))
            .withColumns(
                {
                    "outcome": attempts.outcome_after(last_attempt["kind"], n_tries),
                    "tries": n_tries,
                    "direct_parent": last_attempt["direct_parent"],
                }
            )
        )


class ServiceHealth(TableJob):
    """Maintains failure, throttling and latency metrics over sliding windows."""

    SCHEMA = (
        "window_start timestamp, n_attempts bigint, n_ok bigint, n_not_found bigint, "
        "n_failed bigint, n_throttled bigint, mean_latency_ms double"
    )
    KEYS = ("window_start",)

    def start(
        self,
        request_log: DataFrame,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ) -> StreamingQuery:
        """Start the streaming query, with a window of ``window_duration`` every ``slide_duration``."""
        metrics = (
            deduplicate_stream(
                attempts.parse_attempts(request_log, "http_status", "latency_ms"),
                "attempt_id",
            )
            .groupBy(window("requested_at", window_duration, slide_duration))
            .agg(
                count("*").alias("n_attempts"),
                *[
                    count_if(col("kind") == kind).alias(f"n_{kind}")
                    for kind in RESPONSE_KINDS
                ],
                count_if(col("http_status") == _HTTP_TOO_MANY_REQUESTS).alias(
                    "n_throttled"
                ),
                avg("latency_ms").alias("mean_latency_ms"),
            )
        )
        return self._merge_batches(
            metrics.withColumn("window_start", col("window.start"))
        )


class RetrySessions(TableJob):
    """Sessionizes each key's attempts. Consecutive attempts within `GAP_SECONDS` share a session.

    Attempts in one time bucket of that length always share a session, so they are pre-aggregated.
    Sessions are stored per day, so a batch reads only the affected days and sorts each separately.
    The few sessions that span midnight are merged on read.
    """

    GAP_SECONDS = 60
    SCHEMA = (
        "inchikey string, day bigint, started_at timestamp, n_attempts bigint, n_failed bigint, "
        "last struct<requested_at: timestamp, attempt_id: bigint, kind: string>"
    )
    FOUND_BY = ("inchikey", "day")
    KEYS = (*FOUND_BY, "started_at")

    def start(self, request_log: DataFrame) -> StreamingQuery:
        """Start the streaming query over the request log."""
        new_attempts = deduplicate_stream(
            attempts.parse_attempts(request_log), "attempt_id"
        )
        return self._merge_batches(new_attempts, self._regroup)

    def read(self) -> DataFrame:
        """Return each session's first and last request times, counts and last response kind."""
        stored = super().read()
        gap = lit(timedelta(seconds=self.GAP_SECONDS))
        padded_start = col("started_at") - gap
        padded_end = col("last.requested_at") + gap
        near_midnight = period_index(padded_start, SECONDS_PER_DAY) < period_index(
            padded_end, SECONDS_PER_DAY
        )
        merged = self._sessions(stored.filter(near_midnight), ["inchikey"]).filter(
            "is_first"
        )
        return (
            stored.filter(~near_midnight)
            .union(merged.select(stored.columns))
            .withColumns(
                {"ended_at": col("last.requested_at"), "last_kind": col("last.kind")}
            )
            .select(
                "inchikey",
                "started_at",
                "ended_at",
                "n_attempts",
                "n_failed",
                "last_kind",
            )
        )

    def _regroup(self, batch: DataFrame, _: int) -> DataFrame:
        """Return upserts for new or extended sessions and deletes for those merged into another."""
        day = period_index(col("requested_at"), SECONDS_PER_DAY)
        period = period_index(col("requested_at"), self.GAP_SECONDS)
        partial_sessions = materialize(
            batch.groupBy("inchikey", day.alias("day"), period.alias("period"))
            .agg(
                F.min("requested_at").alias("started_at"),
                count("*").alias("n_attempts"),
                count_if(col("kind") == FAILED).alias("n_failed"),
                F.max(struct(*ATTEMPT_ORDER, "kind")).alias("last"),
            )
            .drop("period"),
            "session-pieces",
        )
        stored = self.table.read(matching=partial_sessions).withColumn(
            "is_new", lit(False)
        )
        combined = stored.unionByName(partial_sessions.withColumn("is_new", lit(True)))
        is_first = col("is_first")
        is_new = col("is_new")
        changed = bool_or(is_new).over(Window.partitionBy(*self.FOUND_BY, "session_no"))
        return (
            self._sessions(combined, self.FOUND_BY, "is_new")
            .withColumns({"changed": changed, "_deleted": ~is_first})
            .filter(col("changed") & (is_first | ~is_new))
        )

    def _sessions(
        self,
        partial_sessions: DataFrame,
        partition_by: Sequence[str],
        *tie_breakers: str,
    ) -> DataFrame:
        """Add ``session_no``, session-level aggregates and ``is_first`` to each partial session."""
        ordered_window = Window.partitionBy(*partition_by).orderBy(
            "started_at", *tie_breakers
        )
        previous_end = F.max("last.requested_at").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = unix_micros("started_at") - unix_micros(previous_end)
        is_first = gap.isNull() | (gap > self.GAP_SECONDS * MICROS_PER_SECOND)
        session_window = Window.partitionBy(*partition_by, "session_no")
        return (
            partial_sessions.withColumn("is_first", is_first)
            .withColumn("session_no", count_if("is_first").over(ordered_window))
            .withColumns(
                {
                    "n_attempts": F.sum("n_attempts").over(session_window),
                    "n_failed": F.sum("n_failed").over(session_window),
                    "last": F.max("last").over(session_window),
                }
            )
        )


class ClassTriplePublisher(TableJob):
    """Appends each class triple to its graph once, as soon as a successful response yields it.

    The streaming state holds each key's classes rather than the resulting compound triples. Only
    compounds with several keys can produce duplicates, so only those are checked against the table.
    """

    SCHEMA = "graph_name string, s string, p string, o string"
    KEYS = ("graph_name", "s", "o")
    FOUND_BY = ("s",)

    def start(
        self,
        request_log: DataFrame,
        links: DataFrame,
        vocabulary: Vocabulary = VOCABULARY,
    ) -> StreamingQuery:
        """Start the streaming query; ``links`` is a static table of ``cid`` and ``inchikey``."""
        classes = explode_parent_classes(
            attempts.parse_attempts(request_log, *PARENTS)
        ).select(
            "inchikey", "graph_name", class_iri(col("class_id"), vocabulary).alias("o")
        )
        compound_iri = mint_iri(vocabulary.compound, col("cid"))
        compound_keys = links.select("inchikey", compound_iri.alias("s")).distinct()
        key_counts = compound_keys.groupBy("s").agg(count("*").alias("n_keys"))
        compounds_by_key = stored_index(
            spread_join(compound_keys, key_counts, "s"), "inchikey"
        )
        build_new_triples = partial(
            self._new_triples, compounds_by_key, vocabulary.iri("rdf:type")
        )
        return self._merge_batches(deduplicate_stream(classes), build_new_triples)

    def _new_triples(
        self, compounds_by_key: KeyedTable, predicate: str, batch: DataFrame, _: int
    ) -> DataFrame:
        classes = materialize(batch, "new-classes")
        affected = materialize(
            compounds_by_key.read(matching=classes), "touched-compounds"
        )
        single_key = affected.filter("n_keys = 1")
        multi_key = affected.filter("n_keys > 1")
        unpublished = (
            spread_join(multi_key, classes, "inchikey")
            .select(*self.KEYS)
            .distinct()
            .join(self.table.read(matching=multi_key), list(self.KEYS), "left_anti")
        )
        new_triples = (
            tiled_join(single_key, classes, "inchikey")
            .select(*self.KEYS)
            .union(unpublished)
        )
        return new_triples.withColumn("p", lit(predicate))
