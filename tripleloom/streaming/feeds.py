"""Run streaming jobs on a data directory whose tables receive new Parquet files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from tripleloom.corpus import Corpus
from tripleloom.sources.tables import stream_table
from tripleloom.streaming import harvest, replies, waiting
from tripleloom.streaming.job import StreamJob


class Feed(NamedTuple):
    """A streaming job, its source tables, and the additional inputs it requires."""

    job: type[StreamJob]
    tables: tuple[str, ...]
    needs_links: bool = False
    mints_iris: bool = False

    def start(
        self, corpus: Corpus, job_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from ``job_dir``. Each source table must be a directory."""
        spark, data_dir = corpus.spark, corpus.data_dir
        inputs = [
            stream_table(spark, f"{data_dir}/{name}.parquet", name)
            for name in self.tables
        ]
        if self.needs_links:
            inputs.append(corpus.links())
        if self.mints_iris:
            inputs.append(corpus.vocabulary)
        return self.job(spark, job_dir, interval).start(*inputs)


FEEDS = {
    "mentions": Feed(harvest.MentionIngest, ("mention_lines",)),
    "compounds": Feed(harvest.CompoundRegistry, ("mention_triples",)),
    "outcomes": Feed(replies.OutcomeTracker, ("lookup_attempts",)),
    "health": Feed(replies.ServiceHealth, ("lookup_attempts",)),
    "sessions": Feed(replies.RetrySessions, ("lookup_attempts",)),
    "classes": Feed(
        replies.ClassTriplePublisher,
        ("lookup_attempts",),
        needs_links=True,
        mints_iris=True,
    ),
    "waits": Feed(
        waiting.TimeToAnswer, ("mention_triples", "lookup_attempts"), needs_links=True
    ),
}
