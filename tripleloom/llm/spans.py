"""Utilities for encoding, merging and removing byte ranges in documents.

A document's ``spans`` are sorted, disjoint, half-open intervals ``[start, end)``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftright,
    size,
)

from tripleloom.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_runs,
)
from tripleloom.llm.batches import Columns

SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"
_LENGTH_BITS = 31


def remove_byte_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the bytes of ``text`` with ``spans`` removed. ``spans`` may be null."""
    return arrow_udf(_bytes_outside_spans, "binary")(text, spans)


def remove_text_spans(text: Column | str, spans: Column | str) -> Column:
    """Like `remove_byte_spans`, but return a string, dropping partially removed characters."""
    return arrow_udf(_text_outside_spans, "string")(text, spans)


def span_counts(spans: Column | str) -> list[Column]:
    """Return total span bytes (``n_removed``) and span count (``n_spans``); both 0 for null."""
    spans = coalesce(spans, array())
    zero = lit(0).cast("long")
    n_bytes = aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
    return [n_bytes.alias("n_removed"), size(spans).cast("long").alias("n_spans")]


def pack_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack each (start, length) pair into a single integer, preserving sort order."""
    return starts << _LENGTH_BITS | lengths


def range_bounds(packed_col: str) -> tuple[Column, Column]:
    """Return the start and end of a column of ranges encoded by `pack_ranges`."""
    start = shiftright(packed_col, _LENGTH_BITS)
    return start, start + col(packed_col) % (1 << _LENGTH_BITS)


def unpacked(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack lists of `pack_ranges` values into global start and end positions.

    A global position holds the byte offset in its low 32 bits and the row index in its high bits.
    """
    packed_ranges, offsets = unpack_list_array(lists)
    starts, lengths = np.divmod(packed_ranges.to_numpy(), 1 << _LENGTH_BITS)
    starts += offsets_to_row_indices(offsets) << 32
    return starts, starts + lengths


def locate_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert global ranges (see `unpacked`) to row indices and row-relative starts and ends."""
    rows, starts = np.divmod(starts, 1 << 32)
    return rows, starts, ends - (rows << 32)


def covered(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def spans_by_document(
    doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Merge global ranges (see `unpacked`) into per-document spans matching `SPANS_SCHEMA`."""
    rows, starts, ends = locate_ranges(*covered(starts, ends))
    run_starts, counts = find_runs(rows)
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "doc_id": doc_ids.take(rows[run_starts]),
        "spans": build_list_array(spans, lengths_to_offsets(counts)),
    }


def _bytes_outside_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = unpack_binary_array(texts)
    flat_spans, span_offsets = unpack_list_array(spans)
    rows = offsets_to_row_indices(span_offsets)
    starts, ends = (
        np.minimum(offsets[rows] + flat_spans.field(name).to_numpy(), offsets[rows + 1])
        for name in ("start", "end")
    )
    retained_slices = [
        data[start:end] for start, end in zip([0, *ends], [*starts, len(data)])
    ]
    retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return build_binary_array(np.concatenate(retained_slices), retained_offsets).cast(
        pa.binary()
    )


def _text_outside_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    retained_bytes = _bytes_outside_spans(texts, spans)
    return pa.array(
        (text.as_py().decode(errors="ignore") for text in retained_bytes), pa.string()
    )
