"""Base classes for streaming jobs.

No job uses a watermark, because harvested data and log rows can arrive months late and must still
be included. Results are therefore independent of arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripleloom.sinks.commits import KeyedTable
from tripleloom.workspace import scratch_tables

# Without a watermark, state grows with the key count. RocksDB keeps it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A resumable streaming job that stores its checkpoint and output in ``folder``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Otherwise it
    processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _apply_default_settings(self.spark, _STATE_SETTINGS):
            return writer.trigger(**self._trigger).start()


class TableJob(StreamJob):
    """A streaming job that upserts into a table with schema `SCHEMA` and primary key `KEYS`.

    Micro-batches look up existing rows by the `FOUND_BY` columns, which default to the primary key.
    """

    SCHEMA: str
    KEYS: Sequence[str]
    FOUND_BY: Sequence[str] | None = None

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.table = KeyedTable(
            spark, f"{folder}/table", self.SCHEMA, self.KEYS, self.FOUND_BY
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.table.read()

    def _merge_batches(
        self,
        stream_df: DataFrame,
        compute_changes: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Merge each micro-batch exactly once, first applying ``compute_changes`` if provided."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.table.has_version(batch_id):
                # Already merged before a restart, but the batch must still run to rebuild state.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_tables(self.spark):
                self.table.merge(
                    (
                        compute_changes(batch_df, batch_id)
                        if compute_changes
                        else batch_df
                    ),
                    batch_id,
                )

        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(merge_batch)
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already configured on the session.

    A streaming query retains the settings it was started with.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
