"""Find duplicate hash keys in a large dataset where most keys are unique.

Spark's per-row overhead far exceeds the size of a key, so keys are shuffled as packed arrays, one
per shard of the key space. Only colliding keys are expanded into rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripleloom.llm.arrays import (
    build_list_array,
    mix64,
    lengths_to_offsets,
    factorize,
    find_runs,
)
from tripleloom.llm.batches import Batches, Columns, map_batches

KEYS_PER_SHARD = 500_000
_PACKED_SCHEMA = "shard long, key array<{}>, doc_id array<long>, place array<long>, known array<boolean>"


class KeyBatch(NamedTuple):
    """Parallel arrays of unsigned 64-bit hashes, document IDs and locations within the document."""

    key: np.ndarray
    doc_id: np.ndarray
    place: np.ndarray


def find_colliding_keys(
    df: DataFrame,
    extract_keys: Callable[[Batches], Iterable[KeyBatch]],
    expected_keys: int,
    across_documents: bool = False,
    short_keys: bool = False,
) -> DataFrame:
    """Return the ``key``, ``doc_id`` and ``place`` of every occurrence of a duplicate key.

    With ``across_documents``, a key must occur in more than one document.

    With ``short_keys``, the full key determines the shard, but only its upper 32 bits are shuffled,
    compared and returned. There are no false negatives. About 1 in 10,000 unique keys is a false
    positive regardless of dataset size, since keys are only compared within a shard.

    The shard count scales with ``expected_keys`` to keep each shard near `KEYS_PER_SHARD`. To avoid
    skew from hot keys, a task that detects a collision locally sends one occurrence to the key's
    shard and partitions the rest by document ID.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(expected_keys / KEYS_PER_SHARD), parallelism)
    key_type = "int" if short_keys else "long"

    def pack_keys(batches: Batches) -> Iterator[Columns]:
        for keys in _coalesce_batches(extract_keys(batches)):
            yield _partition_by_shard(keys, n_shards, across_documents, short_keys)

    # A key's shard depends on the rest of its batch, so task retries must see the same row order.
    packed = map_batches(
        df.sortWithinPartitions(*df.columns), pack_keys, _PACKED_SCHEMA.format(key_type)
    )
    return packed.groupBy("shard").applyInArrow(
        lambda shard: _find_shard_collisions(shard, across_documents),
        f"key {key_type}, doc_id long, place long",
    )


def _coalesce_batches(batches: Iterable[KeyBatch]) -> Iterator[KeyBatch]:
    buffer, n_buffered_keys = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_keys += len(batch.key)
        if n_buffered_keys >= KEYS_PER_SHARD:
            yield KeyBatch(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered_keys = [], 0
    if n_buffered_keys:
        yield KeyBatch(*map(np.concatenate, zip(*buffer)))


def _detect_collisions(
    keys: KeyBatch, across_documents: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of colliding occurrences and one representative index per distinct key."""
    codes, distinct_keys = factorize(keys.key)
    indices = np.arange(len(codes))
    representatives = np.empty(len(distinct_keys), np.int64)
    representatives[codes] = indices
    source_ids = keys.doc_id if across_documents else indices
    has_collision = np.zeros(len(distinct_keys), bool)
    has_collision[codes[source_ids != source_ids[representatives][codes]]] = True
    return has_collision[codes], representatives


def _partition_by_shard(
    keys: KeyBatch, n_shards: int, across_documents: bool, short_keys: bool
) -> Columns:
    is_known_collision, representatives = _detect_collisions(keys, across_documents)
    partition_keys = np.where(is_known_collision, mix64(keys.doc_id), keys.key)
    partition_keys[representatives] = keys.key[representatives]
    shards = (partition_keys % n_shards).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shards, kind="stable")
    starts, lengths = find_runs(shards[order])
    output_keys = (
        (keys.key >> 32).astype(np.int32) if short_keys else keys.key.view(np.int64)
    )
    columns = {**keys._asdict(), "key": output_keys, "known": is_known_collision}
    return {"shard": shards[order[starts]]} | {
        name: build_list_array(values[order], lengths_to_offsets(lengths))
        for name, values in columns.items()
    }


def _find_shard_collisions(shard: pa.Table, across_documents: bool) -> pa.Table:
    *columns, is_known_collision = (
        np.asarray(pc.list_flatten(list_column)) for list_column in shard.columns[1:]
    )
    keys = KeyBatch(*columns)
    return pa.table(keys._asdict()).filter(
        is_known_collision | _detect_collisions(keys, across_documents)[0]
    )
