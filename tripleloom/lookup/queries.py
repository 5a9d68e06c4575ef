"""Queries over the classification service's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.corpus import Corpus
from tripleloom.lookup import attempts, followup, monitoring
from tripleloom.lookup.cache import AnswerCache
from tripleloom.lookup.fetch import TryLog, fetch, make_replay_service
from tripleloom.sinks.text import read_output_lines
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path


def fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Look up each mentioned compound's key in the replay service; return one row per request."""
    corpus = Corpus(spark, data_dir, vocabulary)
    try_log = TryLog(spark, output or make_unique_path(spark, "tries"))
    fetch(corpus.pairs_of_interest(), make_replay_service(corpus.log()), try_log)
    return try_log.read().select(
        "inchikey", "try_no", "request_url", "http_status", "kind"
    )


def lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's final outcome under the retry policy and the attempt that resolved it."""
    return attempts.outcome_report(Corpus(spark, data_dir).log())


def parse_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the direct and alternative parents from every HTTP 2xx response."""
    return attempts.parse_successful_replies(Corpus(spark, data_dir).log())


def upsert_answer_cache(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each key's latest definitive response into the cache and return the cache table."""
    cache = AnswerCache(spark, output or make_unique_path(spark, "answer-cache"))
    cache.merge(Corpus(spark, data_dir).log())
    return cache.read()


def lookup_backlog(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return the keys that still need a lookup, ranked by descending publication count."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return followup.build_backlog(
        corpus.links(), corpus.mention_pairs(), corpus.outcomes()
    )


def export_failed_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Export the mentioned compounds and keys whose lookup failed; return the written lines."""
    corpus = Corpus(spark, data_dir, vocabulary)
    path = f"{output or make_unique_path(spark, 'failed-ids')}/failed_ids.txt"
    followup.write_failed_ids(
        corpus.pairs_of_interest(), corpus.outcomes("error_text"), path
    )
    return read_output_lines(spark, path)


def classification_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's direct parent history across lookups as validity periods (SCD Type 2)."""
    return followup.direct_parent_history(Corpus(spark, data_dir).log())


def skeleton_fallback(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """For each unclassified key, propose the most common class among its stereoisomers."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return followup.propose_parents_by_skeleton(
        corpus.links(), corpus.answers("direct_parent")
    )


def service_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly request concurrency against the service's limit of 12."""
    return monitoring.hourly_load(Corpus(spark, data_dir).log())


def lookup_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's median and tail latencies per day and response kind."""
    return monitoring.latency_quantiles(Corpus(spark, data_dir).log())


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many keys each of the 11 tries resolves, to evaluate the retry limit."""
    return monitoring.yield_by_try(Corpus(spark, data_dir).log())
