"""Deduplication for streams with heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys`` (all columns by default), keeping the first row per key.

    Spark shuffles all duplicates of a row to the task that holds its state, with no map-side
    combine. To limit skew, each task first deduplicates within its own Arrow batches. Nested
    columns are not supported.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys) or None
    )
