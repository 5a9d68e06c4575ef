"""Exact substring deduplication across documents using suffix arrays.

A *window* is a substring of ``window`` bytes of a UTF-8 text. A byte is removed if it lies in a
window that also occurs in a document with a smaller ``doc_id``. Repeats within a document are kept.

A corpus is too large for one suffix array, but identical windows have identical `anchors`, so it
can be partitioned into buckets that are sorted independently:

1. Keep windows whose anchor occurs in only one document. Only the *passages* between them need
   further processing.
2. Split passages into *pieces*, one per anchor segment, and deduplicate them, keeping the earliest.
3. Re-split buckets that have many distinct pieces with a longer anchor until they are small.
4. Build suffix arrays over the buckets to group identical windows and find first occurrences.

Pieces overlap, so they are several times the size of their passages. Each bucket is therefore
deduplicated, counted and sorted in the same task that reads it from the shuffle.

Hashes are used only for partitioning. Windows are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    when,
    xxhash64,
)

from tripleloom.llm.anchors import (
    MIN_ANCHOR_BYTES,
    AnchorSegments,
    iter_anchor_segments,
)
from tripleloom.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    build_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_by_weight,
    concat_ranges,
    factorize,
    find_runs,
)
from tripleloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    rebatch_by_key,
)
from tripleloom.llm.collisions import KeyBatch, find_colliding_keys
from tripleloom.llm.spans import (
    SPANS_SCHEMA,
    covered,
    remove_text_spans,
    locate_ranges,
    pack_ranges,
    spans_by_document,
    unpacked,
)
from tripleloom.llm.suffix_arrays import build_suffix_arrays
from tripleloom.llm.tables import document_texts, join_texts, store, update_texts
from tripleloom.workspace import materialize_with_cleanup

WINDOW = 50
BUCKET_PIECES = 32
# Target size of each text of concatenated buckets, and of each vectorized sort batch.
_TEXT_BYTES = 512
_SORTED_BYTES = 512 * 1024
# Anchors are counted in hash slots to detect skew. A slot is hot if its piece count exceeds both
# a fixed threshold and a multiple of the mean.
_SLOTS = 65_536
HOT_SLOT_PIECES = 1_000
_HOT_SLOT_FACTOR = 4

_PIECES_SCHEMA = "anchor long, doc_id long, start long, text binary"


def find_duplicate_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the ``doc_id`` and ``spans`` of each document with duplicate bytes to remove.

    Spans are the maximal runs of removed bytes, as sorted half-open intervals ``[start, end)``.
    Texts that are null or shorter than a window produce no spans.
    """
    if window < MIN_ANCHOR_BYTES:
        raise ValueError(f"a window needs {MIN_ANCHOR_BYTES} bytes")
    initial_anchor_size = max(window // 2 - 1, MIN_ANCHOR_BYTES)
    anchor_sizes = (
        initial_anchor_size,
        (initial_anchor_size + 2 * window) // 3,
        window,
    )

    def compute_spans() -> DataFrame:
        texts = document_texts(docs)
        shared_ranges = _find_shared_ranges(texts, window, initial_anchor_size)
        first_occurrences = _refine_buckets(
            _extract_shared_passages(texts, shared_ranges, window), window, anchor_sizes
        )
        ranges_by_doc = (
            shared_ranges.select("doc_id", explode("places").alias("shared"))
            .unionByName(first_occurrences, allowMissingColumns=True)
            .repartition("doc_id")
            .groupBy("doc_id")
            .agg(
                collect_list("shared").alias("shared"),
                collect_list("first").alias("first"),
            )
        )
        return store(
            map_batches(
                ranges_by_doc, partial(_build_duplicate_spans, window), SPANS_SCHEMA
            ),
            "spans",
        )

    return materialize_with_cleanup(docs.sparkSession, compute_spans, "spans")


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, dropping partially removed characters."""
    return update_texts(
        docs, find_duplicate_spans(docs, window), remove_text_spans("text", "spans")
    )


def _find_shared_ranges(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Find each document's maximal window ranges (``places``) with anchors shared by another."""

    def iter_anchor_keys(batches: Batches) -> Iterator[KeyBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for segments in iter_anchor_segments(
                *unpack_binary_array(batch["text"]), window, anchor
            ):
                yield KeyBatch(
                    segments.anchor,
                    doc_ids[segments.row],
                    pack_ranges(segments.start, segments.n_windows),
                )

    def merge_ranges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows, starts, ends = locate_ranges(*covered(*unpacked(batch["places"])))
            merged_ranges = build_list_array(
                pack_ranges(starts, ends - starts),
                lengths_to_offsets(np.bincount(rows)),
            )
            yield {"doc_id": batch["doc_id"], "places": merged_ranges}

    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_segments = 2 * n_bytes // (window - anchor + 2)
    shared_ranges = (
        find_colliding_keys(
            texts,
            iter_anchor_keys,
            estimated_segments,
            across_documents=True,
            short_keys=True,
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("place").alias("places"))
    )
    return store(
        map_batches(shared_ranges, merge_ranges, "doc_id long, places array<long>"),
        "shared",
    )


def _extract_shared_passages(
    texts: DataFrame, shared_ranges: DataFrame, window: int
) -> DataFrame:
    """Extract the ``text`` of each shared range, dropping passages seen in an earlier document."""

    def slice_passages(chunk: pa.RecordBatch) -> Columns:
        rows, starts, ends = locate_ranges(*unpacked(chunk["places"]))
        data = chunk["text"].cast(pa.binary()).to_pylist()
        return {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "text": [
                data[row][start:end]
                for row, start, end in zip(rows, starts, ends + window - 1)
            ],
        }

    passages = map_texts(
        join_texts(shared_ranges, texts),
        slice_passages,
        "doc_id long, start long, text binary",
    )
    deduplicated = _deduplicate_pieces(passages.withColumn("anchor", xxhash64("text")))
    return store(deduplicated.drop("anchor"), "passages")


def _refine_buckets(
    passages: DataFrame, window: int, anchor_sizes: tuple[int, ...]
) -> DataFrame:
    """Split passages until buckets are small and return first-occurrence ranges as ``first``."""
    pending, first_occurrences = passages, []
    for anchor in anchor_sizes:
        regular_pieces, hot_pieces = _split_passages(pending, window, anchor)
        if anchor == window:
            bucket_results = _sort_buckets(
                regular_pieces.unionByName(hot_pieces), window, can_cut=False
            )
            first_occurrences.append(bucket_results.select("doc_id", "first"))
            break
        bucket_results = _sort_buckets(regular_pieces, window).unionByName(
            hot_pieces, allowMissingColumns=True
        )
        bucket_results = store(bucket_results.drop("anchor"), "buckets")
        first_occurrences.append(
            bucket_results.select("doc_id", "first").filter(col("first").isNotNull())
        )
        pending = bucket_results.drop("first").filter(col("text").isNotNull())
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, first_occurrences)


def _split_passages(
    passages: DataFrame, window: int, anchor: int
) -> tuple[DataFrame, DataFrame]:
    """Split passages into pieces whose bucket fits in one task and deduplicated hot-slot pieces.

    Split points depend on a text's position in its batch, which must be stable across task
    retries, so ``passages`` must be materialized.
    """

    def extract_slot_pieces(slots: np.ndarray) -> DataFrame:
        return map_batches(
            passages, partial(_extract_pieces, window, anchor, slots), _PIECES_SCHEMA
        )

    is_hot = _find_hot_slots(passages, window, anchor)
    regular_pieces = extract_slot_pieces(~is_hot)
    return regular_pieces, (
        _deduplicate_pieces(extract_slot_pieces(is_hot))
        if is_hot.any()
        else regular_pieces.limit(0)
    )


def _find_hot_slots(passages: DataFrame, window: int, anchor: int) -> np.ndarray:
    """Return a mask of the hash slots that may contain a bucket too large for one task."""

    def count_pieces(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for segments in iter_anchor_segments(
                *unpack_binary_array(batch["text"]), window, anchor
            ):
                np.add.at(counts, segments.anchor % _SLOTS, 1)
        yield {"slot": np.flatnonzero(counts), "n_pieces": counts[counts > 0]}

    partial_counts = map_batches(
        passages.select("text"), count_pieces, "slot long, n_pieces long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n_pieces").alias("n_pieces"))
    totals = store(totals, "slot-sizes").toArrow()
    sizes = np.zeros(_SLOTS, np.int64)
    sizes[totals["slot"].to_numpy()] = totals["n_pieces"].to_numpy()
    return sizes > max(HOT_SLOT_PIECES, _HOT_SLOT_FACTOR * sizes.mean())


def _sort_buckets(pieces: DataFrame, window: int, can_cut: bool = True) -> DataFrame:
    """Return first-occurrence ranges (``first``) for small buckets and pieces for oversized ones."""
    bucket_window = Window.partitionBy("anchor")
    has_multiple_docs = F.min("doc_id").over(bucket_window) < F.max("doc_id").over(
        bucket_window
    )
    is_oversized = has_multiple_docs & (count("*").over(bucket_window) > BUCKET_PIECES)
    # Re-key oversized buckets by text hash so that no single batch has to hold all their pieces.
    batch_key = when(col("is_crowded"), xxhash64("text")).otherwise(col("anchor"))
    buckets = (
        _deduplicate_pieces(pieces.repartition("anchor"))
        .withColumn("is_crowded", is_oversized if can_cut else lit(False))
        .sortWithinPartitions("anchor")
        .withColumn("anchor", batch_key)
    )
    return map_batches(
        buckets, partial(_sort_small_buckets, window), f"{_PIECES_SCHEMA}, first long"
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces across documents, keeping those with the lowest ``doc_id``.

    Spark also applies the rank filter before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy("anchor", "text").orderBy("doc_id"))
    return pieces.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")


def _extract_pieces(
    window: int, anchor: int, slots: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        data, offsets = unpack_binary_array(batch["text"])
        for all_segments in iter_anchor_segments(data, offsets, window, anchor):
            is_selected = slots[all_segments.anchor % _SLOTS]
            segments = AnchorSegments(*(column[is_selected] for column in all_segments))
            lengths = segments.n_windows + window - 1
            piece_bytes = data[
                concat_ranges(offsets[segments.row] + segments.start, lengths)
            ]
            yield {
                "anchor": segments.anchor.view(np.int64),
                "doc_id": batch["doc_id"].take(segments.row),
                "start": batch["start"].to_numpy()[segments.row] + segments.start,
                "text": build_binary_array(piece_bytes, lengths_to_offsets(lengths)),
            }


def _sort_small_buckets(window: int, batches: Batches) -> Iterator[Columns]:
    """Apply `_first_occurrence_windows` to small buckets and pass oversized buckets through."""
    for batch in rebatch_by_key(batches, "anchor", 8 * _SORTED_BYTES):
        oversized = batch.filter(batch["is_crowded"])
        yield dict(
            zip(oversized.column_names, oversized.columns),
            first=pa.nulls(len(oversized)),
        )
        if len(oversized) < len(batch):
            first_occurrences = _first_occurrence_windows(
                window, batch.filter(pc.invert(batch["is_crowded"]))
            )
            yield dict.fromkeys(
                batch.column_names, pa.nulls(len(first_occurrences["first"]))
            ) | first_occurrences


def _first_occurrence_windows(window: int, batch: pa.RecordBatch) -> Columns:
    """Return the ranges of windows that do not occur in an earlier document.

    ``batch`` must contain complete buckets, sorted by anchor.
    """
    doc_ids = batch["doc_id"].to_numpy()
    piece_ids, pieces = factorize(batch["text"])
    # Sort each distinct piece only once, even if it repeats within a document.
    representative_rows = np.empty(len(pieces), np.int64)
    representative_rows[piece_ids] = np.arange(len(batch))
    distinct_rows = np.sort(representative_rows)
    piece_ids = distinct_rows.searchsorted(representative_rows)[piece_ids]
    range_piece_ids, starts, lengths = _first_occurrence_ranges(
        batch.take(distinct_rows), window
    )
    counts = np.bincount(range_piece_ids, minlength=len(pieces))
    rows = offsets_to_row_indices(lengths_to_offsets(counts[piece_ids]))
    range_indices = concat_ranges(
        lengths_to_offsets(counts)[piece_ids], counts[piece_ids]
    )
    return {
        "doc_id": doc_ids[rows],
        "first": pack_ranges(
            batch["start"].to_numpy()[rows] + starts[range_indices],
            lengths[range_indices],
        ),
    }


def _first_occurrence_ranges(
    pieces: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and length of first-occurrence ranges in complete buckets."""
    doc_ids = pieces["doc_id"].to_numpy()
    sizes = pc.binary_length(pieces["text"]).to_numpy()
    offsets = lengths_to_offsets(sizes - window + 2)
    is_first = np.ones(offsets[-1], bool)
    is_first[offsets[1:] - 1] = False
    starts, lengths = find_runs(pieces["anchor"].to_numpy())
    has_multiple_docs = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    n_bytes = np.add.reduceat(sizes, starts)[has_multiple_docs]
    starts = starts[has_multiple_docs]
    lengths = lengths[has_multiple_docs]
    # Batch buckets of similar size, since the longest text determines the number of iterations.
    size_order = np.argsort(n_bytes)
    for begin, end in pairwise(split_by_weight(n_bytes[size_order], _SORTED_BYTES)):
        bucket_ids = size_order[begin:end]
        rows = concat_ranges(starts[bucket_ids], lengths[bucket_ids])
        text_offsets = lengths_to_offsets(n_bytes[bucket_ids])[
            split_by_weight(n_bytes[bucket_ids], _TEXT_BYTES)
        ]
        duplicate_rows, duplicate_starts = _find_duplicate_windows(
            pieces.take(rows), text_offsets, window
        )
        is_first[offsets[rows[duplicate_rows]] + duplicate_starts] = False
    starts, lengths = find_runs(is_first)
    starts, lengths = starts[is_first[starts]], lengths[is_first[starts]]
    piece_ids = offsets.searchsorted(starts, "right") - 1
    return piece_ids, starts - offsets[piece_ids], lengths


def _find_duplicate_windows(
    pieces: pa.RecordBatch, text_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and start of each window that also occurs in an earlier document.

    Windows are compared within each suffix array.
    """
    data, offsets = unpack_binary_array(pieces["text"])
    suffixes = build_suffix_arrays(data, text_offsets)
    rows = offsets_to_row_indices(offsets)[suffixes]
    has_full_window = suffixes + window <= offsets[rows + 1]
    suffixes = suffixes[has_full_window]
    rows = rows[has_full_window]
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))[
        suffixes
    ]
    starts, lengths = find_runs(windows)
    doc_ids = pieces["doc_id"].to_numpy()[rows]
    is_duplicate = doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)
    return rows[is_duplicate], (suffixes - offsets[rows])[is_duplicate]


def _build_duplicate_spans(window: int, batches: Batches) -> Iterator[Columns]:
    """Yield the byte spans of each document's shared windows, excluding first occurrences."""
    for batch in batches:
        (shared_starts, shared_ends), (first_starts, first_ends) = map(
            unpacked, batch.columns[1:]
        )
        events = np.concatenate([shared_starts, first_ends, shared_ends, first_starts])
        order = np.argsort(events)
        depth = np.cumsum(np.where(order < len(events) // 2, 1, -1))
        events = events[order]
        duplicate_indices = np.flatnonzero(
            (depth[:-1] > 0) & (events[:-1] < events[1:])
        )
        yield spans_by_document(
            batch["doc_id"],
            events[duplicate_indices],
            events[duplicate_indices + 1] + window - 1,
        )
