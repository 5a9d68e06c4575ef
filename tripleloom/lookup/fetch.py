"""Query the classification service in bulk with bounded concurrency, and persist every response."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.functions.replies import FAILED, OK
from tripleloom.lookup import attempts
from tripleloom.lookup.attempts import ATTEMPT_ORDER, EXHAUSTED, MAX_TRIES, PARENTS
from tripleloom.lookup.client import Client, Reply, Request, ask, recorded_reply
from tripleloom.operators.joins import anti_join, spread_join
from tripleloom.operators.ordered import top_k
from tripleloom.sinks.commits import CommitLog
from tripleloom.workspace import LoopState, materialize, read_parquet, scratch_tables

logger = logging.getLogger(__name__)

TRY_SCHEMA = (
    "inchikey string, try_no int, request_url string, requested_at timestamp, latency_ms int, "
    "kind string, http_status int, error_text string, body string"
)


@dataclass(frozen=True)
class Service:
    """Client, concurrency and retry settings for a classification service.

    ``client`` runs on the executors. The optional ``context`` maps a DataFrame of distinct keys to
    one of ``inchikey`` and ``context``, which supplies per-key data to the client. Attempts are
    committed every ``keys_per_commit`` keys, which bounds the requests lost in a crash; None
    commits once, at the end.
    """

    client: Client
    base_url: str = "http://classes.example.org/entities/"
    max_in_flight: int = 12
    max_tries: int = MAX_TRIES
    pause_seconds: float = 10.0
    keys_per_commit: int | None = 20_000
    context: Callable[[DataFrame], DataFrame] | None = None

    def __post_init__(self):
        for name in ("max_in_flight", "max_tries", "keys_per_commit"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.pause_seconds < 0:
            raise ValueError("pause_seconds must not be negative")


def make_replay_service(log: DataFrame, **options) -> Service:
    """Create a service that answers each key's n-th request with its n-th attempt in ``log``.

    Use this to replay a build offline. Responses reach the client through a join, so the log can
    be of any size. ``options`` are additional `Service` fields.
    """
    attempt_window = Window.partitionBy("inchikey").orderBy(*ATTEMPT_ORDER)
    replies = sort_array(collect_set(struct("try_no", *Reply._fields)))

    def build_context(keys: DataFrame) -> DataFrame:
        return (
            spread_join(log, keys, "inchikey", "left_semi")
            .withColumn("try_no", dense_rank().over(attempt_window))
            .where(col("try_no") <= options.get("max_tries", MAX_TRIES))
            .groupBy("inchikey")
            .agg(replies.alias("context"))
        )

    options = {"pause_seconds": 0.0, "keys_per_commit": None, **options}
    return Service(recorded_reply, context=build_context, **options)


class TryLog:
    """Persistent attempt log for one or more builds; the source of truth for lookup results."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = CommitLog(spark, folder)

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        return self._log.next_version()

    def append(self, tries: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``tries`` atomically and return the committed rows."""
        with self._log.commit("tries", version) as commit:
            tries.write.parquet(commit.folder)
        return read_parquet(self._spark, TRY_SCHEMA, commit.folder)

    def read(self) -> DataFrame:
        """Read all committed attempts as rows of `TRY_SCHEMA`."""
        return read_parquet(
            self._spark, TRY_SCHEMA, *[commit.folder for commit in self._log.commits()]
        )

    def as_request_log(self) -> DataFrame:
        """Convert the attempts to the request log schema used by the cache and reports."""
        attempt_id = xxhash64("inchikey", "try_no", "requested_at").alias("attempt_id")
        logged_at = col("requested_at").alias("logged_at")
        return self.read().select(
            attempt_id,
            "inchikey",
            "requested_at",
            logged_at,
            "latency_ms",
            *Reply._fields,
        )

    def outcomes(self, max_tries: int = MAX_TRIES) -> DataFrame:
        """Return each requested key's ``outcome``, ``tries`` count and last ``error_text``.

        A key is marked exhausted if its response was stored as ok but `answers` cannot parse it.
        """
        classified = attempts.with_parsed_reply(
            self.read().withColumn("stored_kind", col("kind"))
        )
        is_unreadable = (col("stored_kind") == OK) & (col("kind") != OK)
        outcome = attempts.outcome_after(col("stored_kind"), col("try_no"), max_tries)
        return top_k(classified, ["inchikey"], [desc("try_no")], 1, "recency").select(
            "inchikey",
            when(is_unreadable, EXHAUSTED).otherwise(outcome).alias("outcome"),
            col("try_no").alias("tries"),
            when(is_unreadable, "unreadable reply")
            .otherwise(col("error_text"))
            .alias("error_text"),
        )

    def answers(self) -> DataFrame:
        """Return the direct and alternative parents of each key with an ok response."""
        successes = self.read().where(col("kind") == OK)
        return attempts.with_parsed_reply(successes, *PARENTS).select(
            "inchikey", *PARENTS
        )


def fetch(
    keys: DataFrame, service: Service, log: TryLog, last_try: int | None = None
) -> None:
    """Look up each ``inchikey`` in ``keys``, retrying failures, and append the attempts to ``log``.

    Each key resumes from its last committed attempt, so a rerun never repeats committed requests.
    ``last_try`` lowers the service's attempt limit for this call. Each of the ``max_in_flight``
    tasks sends one request at a time. Keys still in backoff at the end of a batch carry over to
    the next, so only the last batch waits for retries.
    """
    if keys.sparkSession.conf.get("spark.speculation", "false") == "true":
        logger.warning(
            "with spark.speculation on, copies of slow tasks repeat their requests"
        )
    last_try = (
        service.max_tries if last_try is None else min(last_try, service.max_tries)
    )
    initial_keys = keys.select("inchikey").distinct()
    initial_keys = initial_keys.withColumns({"try_no": lit(1), "not_before": lit(0.0)})
    with scratch_tables(keys.sparkSession):
        pending_keys = materialize(
            _get_pending_keys(initial_keys, log.read(), service, last_try), "open-keys"
        )
        *batches, last_batch = _split_into_batches(
            pending_keys, service.keys_per_commit
        )
        state, retry_keys, version = (
            LoopState("pausing-keys"),
            pending_keys.limit(0),
            log.next_version(),
        )
        for i, batch in enumerate(batches):
            batch = batch.union(retry_keys)
            tries = log.append(
                _send_requests(batch, service, last_try, may_idle=False), version + i
            )
            retry_keys = state.save(
                _get_pending_keys(batch, tries, service, last_try).where("try_no > 1")
            )
        last_tries = _send_requests(
            last_batch.union(retry_keys), service, last_try, may_idle=True
        )
        log.append(last_tries, version + len(batches))


def fetch_new(keys: DataFrame, service: Service, log: TryLog) -> None:
    """Like `fetch`, but only for keys with no attempts in ``log``."""
    fetch(anti_join(keys.select("inchikey"), log.read(), "inchikey"), service, log)


def _get_pending_keys(
    keys: DataFrame, tries: DataFrame, service: Service, last_try: int
) -> DataFrame:
    """Return keys still pending after ``tries``, with their next ``try_no`` and ``not_before``."""
    ended_at = col("requested_at").cast("double") + (col("latency_ms") + 1) / 1000
    progress = tries.groupBy("inchikey").agg(
        (F.max("try_no") + 1).alias("next_try"),
        (F.max(ended_at) + service.pause_seconds).alias("rested_at"),
        bool_or(col("kind") != FAILED).alias("decided"),
    )
    return (
        keys.join(progress, "inchikey", "left")
        .where(~col("decided").eqNullSafe(True))
        .select(
            "inchikey",
            coalesce("next_try", "try_no").alias("try_no"),
            coalesce("rested_at", "not_before").alias("not_before"),
        )
        .where(col("try_no") <= last_try)
    )


def _split_into_batches(keys: DataFrame, batch_size: int | None) -> list[DataFrame]:
    n_batches = math.ceil(keys.count() / batch_size) if batch_size else 1
    if n_batches <= 1:
        return [keys]
    bucketed = keys.withColumn("wave", pmod(xxhash64("inchikey"), lit(n_batches)))
    bucketed = materialize(bucketed.repartition("wave"), "waves", partition_by=["wave"])
    return [
        bucketed.where(col("wave") == batch_id).drop("wave")
        for batch_id in range(n_batches)
    ]


def _send_requests(
    keys: DataFrame, service: Service, last_try: int, may_idle: bool
) -> DataFrame:
    if service.context is not None:
        keys = keys.join(service.context(keys.select("inchikey")), "inchikey", "left")
    client = service.client
    pause_seconds = service.pause_seconds
    schema = to_arrow_schema(StructType.fromDDL(TRY_SCHEMA))

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requests = [Request(**row) for row in batch.to_pylist()]
            tries = list(ask(requests, client, last_try, pause_seconds, may_idle))
            yield pa.RecordBatch.from_pylist(tries, schema)

    url = concat(lit(service.base_url), "inchikey", lit(".json"))
    return (
        keys.repartition(service.max_in_flight, xxhash64("inchikey"))
        .withColumn("url", url)
        .mapInArrow(send_batches, TRY_SCHEMA)
    )
