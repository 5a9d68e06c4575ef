"""Run NumPy code over a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripleloom.llm.arrays import split_by_weight, find_runs

CHUNK_BYTES = 1024 * 1024

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        # Python workers are reused and would otherwise retain their largest task's peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk from `iter_chunks`. ``df`` must have a ``text`` column."""
    return map_batches(df, lambda batches: map(func, iter_chunks(batches)), schema)


def iter_chunks(batches: Batches, target_bytes: int = CHUNK_BYTES) -> Batches:
    """Yield batch slices with about ``target_bytes`` of ``text`` each. Rows are never split."""
    for batch in batches:
        for start, end in pairwise(
            split_by_weight(pc.binary_length(batch["text"]).to_numpy(), target_bytes)
        ):
            yield batch[start:end]


def rebatch_by_key(batches: Batches, key: str, min_bytes: int) -> Batches:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= min_bytes:
            combined = pa.concat_batches(buffered)
            last_group_start = find_runs(combined[key].to_numpy())[0][-1]
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if buffered:
        yield pa.concat_batches(buffered)
