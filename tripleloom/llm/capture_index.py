"""Build a globally sorted index of archive captures using an external merge sort.

Each task sorts its captures into a run. Sampled boundaries range-partition the key space into
equally sized shards, and each run is split at those boundaries. One task per shard then does a
k-way merge of its run slices using a loser tree. A URL with many captures can span several shards.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nvl,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)

from tripleloom.llm.arrays import (
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    factorize,
    find_runs,
)
from tripleloom.llm.batches import Batches, Columns, map_batches
from tripleloom.llm.tables import store
from tripleloom.workspace import materialize_lookup_table

CAPTURES_PER_SHARD = 100_000
_SAMPLES_PER_SHARD = 100


def url_key(url: Column) -> Column:
    """Return a SURT-style sort key, e.g. ``org,example)/a?b`` for ``http://example.org/a?b``.

    URLs from the same site sort together. The key is lowercased and omits the scheme, user info,
    ``www.`` prefix, default port and fragment.
    """
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    url_pattern = (
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)/?([^#]*)"
    )
    host = regexp_replace(
        regexp_extract(normalized_url, url_pattern, 1), ":(?:80|443)$", ""
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat(
        reversed_host, lit(")/"), regexp_extract(normalized_url, url_pattern, 2)
    )


def build_capture_index(
    records: DataFrame, shard_captures: int = CAPTURES_PER_SHARD
) -> DataFrame:
    """Index rows that have a ``url``, an ISO ``date`` and a ``record_id``, such as WARC records.

    Each input row is returned as a ``capture`` struct with its ``url_key``. ``shard`` and
    ``position`` give the sort order by key, date and ID, treating nulls as empty strings.
    ``capture_no`` is the 1-based row number within each key. ``records`` is scanned three times,
    so it should be materialized first.
    """
    key = url_key(col("url"))
    date, record_id = (coalesce(name, lit("")) for name in ("date", "record_id"))
    keyed_records = records.select(
        concat_ws(" ", key, date, record_id).alias("sort_key"),
        key.alias("url_key"),
        struct("*").alias("capture"),
    )
    boundaries = _sample_shard_boundaries(keyed_records, shard_captures)

    def split_run_by_shard(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shards = np.array(
                [bisect_right(boundaries, key) for key in batch[0].to_pylist()]
            )
            starts, lengths = find_runs(shards)
            parts = build_list_array(
                batch.to_struct_array(), lengths_to_offsets(lengths)
            )
            yield {"shard": shards[starts], "part": parts}

    column_types = dict(keyed_records.dtypes)
    parts = map_batches(
        keyed_records.sortWithinPartitions("sort_key"),
        split_run_by_shard,
        f"shard long, part array<{keyed_records.schema.simpleString()}>",
    )
    schema = (
        f"shard long, position long, url_key string, capture_no long, capture {column_types['capture']}, "
        "is_last boolean"
    )
    merged = store(
        parts.groupBy("shard").applyInArrow(_merge_shard, schema), "captures"
    )
    return _renumber_across_shards(merged)


def argsort_sorted_runs(keys: Sequence, offsets: Sequence[int]) -> list[int]:
    """Return the indices that sort ``keys`` ascending, given the offsets of its sorted runs.

    Uses a loser tree, where each internal node stores the run that lost the comparison there.
    Advancing the winning run only repeats the comparisons on its path to the root. The merge is
    stable: ties go to the earlier run.
    """
    cursors = list(offsets[:-1])
    ends = offsets[1:]
    n_runs = len(offsets) - 1

    def peek_run(run: int) -> tuple:
        return (
            (False, keys[cursors[run]], run)
            if cursors[run] < ends[run]
            else (True, None, run)
        )

    losers: list = [None] * n_runs
    winners = losers + [peek_run(run) for run in range(n_runs)]
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    order, winner = [], winners[1] if n_runs else None
    for _ in keys:
        run = winner[-1]
        order.append(cursors[run])
        cursors[run] += 1
        winner, node = peek_run(run), n_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
    return order


def _sample_shard_boundaries(
    keyed_records: DataFrame, shard_captures: int
) -> list[str]:
    """Sample the lower bound of each shard after the first, collecting only one key per shard."""
    n_captures = keyed_records.count()
    parallelism = keyed_records.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_captures / shard_captures), parallelism)
    sample_interval = max(n_captures // (n_shards * _SAMPLES_PER_SHARD), 1)
    lower_bounds = (
        keyed_records.select("sort_key")
        .filter(pmod(xxhash64("sort_key"), lit(sample_interval)) == 0)
        .repartitionByRange(n_shards, "sort_key")
        .groupBy(spark_partition_id())
        .agg(F.min("sort_key").alias("first"))
    )
    return sorted(row.first for row in lower_bounds.collect())[1:]


def _merge_shard(parts: pa.Table) -> pa.Table:
    entries, offsets = unpack_list_array(parts["part"].combine_chunks())
    entries = entries.take(
        argsort_sorted_runs(entries.field("sort_key").to_pylist(), offsets.tolist())
    )
    positions = np.arange(len(entries))
    return pa.table(
        {
            "shard": pa.repeat(parts["shard"][0], len(entries)),
            "position": positions,
            "url_key": entries.field("url_key"),
            "capture_no": concat_ranges(
                1, find_runs(factorize(entries.field("url_key"))[0])[1]
            ),
            "capture": entries.field("capture"),
            "is_last": positions == len(entries) - 1,
        }
    )


def _renumber_across_shards(merged: DataFrame) -> DataFrame:
    """Offset ``capture_no`` for URLs that span shards, using each shard's first and last rows."""
    url_window = Window.partitionBy("url_key").orderBy("shard")
    preceding_shards = url_window.rowsBetween(Window.unboundedPreceding, -1)
    capture_offsets = (
        merged.filter("is_last OR position = 0")
        .groupBy("url_key", "shard")
        .agg(F.max("capture_no").alias("n_captures"))
        .select(
            "url_key",
            "shard",
            F.sum("n_captures").over(preceding_shards).alias("n_earlier"),
        )
        .dropna()
    )
    return merged.join(
        materialize_lookup_table(capture_offsets, "carried"),
        ["url_key", "shard"],
        "left",
    ).select(
        "shard",
        "position",
        "url_key",
        (col("capture_no") + nvl("n_earlier", lit(0))).alias("capture_no"),
        "capture",
    )
