"""Extend duplicate passage matches from their outermost excerpts to their true boundaries.

Matching excerpts cover a passage except for some words at either end. At each boundary of a run of
excerpts, the adjacent words (the *margin*) are compared with those next to the same excerpt in its
first document. Each margin is extracted once, however many duplicates reference it, and full texts
are never joined to each other.

A *point* is the byte offset where a margin starts, negated if the margin runs backwards.
"""

from __future__ import annotations

import re
from functools import partial
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    inline,
    lag,
    lead,
    lit,
    nvl,
    struct,
    when,
)

from tripleloom.llm.arrays import (
    unpack_list_array,
    offsets_to_row_indices,
    to_string_list,
)
from tripleloom.llm.batches import Columns, map_batches, map_texts
from tripleloom.llm.spans import range_bounds, pack_ranges
from tripleloom.llm.tables import join_texts, store
from tripleloom.operators.joins import spread_join


def extend_passage_matches(
    excerpts: DataFrame, texts: DataFrame, n_words: int
) -> DataFrame:
    """Return the ``doc_id`` and ``place`` of each match extension, up to ``n_words`` words long.

    All ``excerpts`` must have the same word count. Each row holds the ``doc_id`` and ``place``
    (see `pack_ranges`) of a ``copy`` and its ``original``. Matching ignores case and whitespace.
    """
    boundaries = store(_find_match_boundaries(excerpts), "ends")
    points = (
        boundaries.select("doc_id", "point")
        .union(boundaries.select("original_id", "original_point"))
        .groupBy("doc_id")
        .agg(collect_set("point").alias("points"))
    )
    margins = map_texts(
        join_texts(store(points, "points"), texts),
        partial(_extract_margins, n_words),
        "doc_id long, point long, margin binary",
    )
    margins = store(margins.dropDuplicates(["doc_id", "point"]), "margins")
    margin_pairs = spread_join(
        boundaries.join(margins, ["doc_id", "point"]),
        margins.toDF("original_id", "original_point", "original_margin"),
        ["original_id", "original_point"],
    )
    return store(
        map_batches(
            margin_pairs, partial(map, _match_common_prefix), "doc_id long, place long"
        ),
        "ends",
    )


def _find_match_boundaries(excerpts: DataFrame) -> DataFrame:
    """Return each boundary ``point`` of a run of overlapping excerpts and its ``original_point``."""
    (start, end), (original_start, original_end) = range_bounds(
        "copy.place"
    ), range_bounds("original.place")
    doc_window = Window.partitionBy("copy.doc_id").orderBy("copy.place")

    def make_boundary(point: Column, original_point: Column) -> Column:
        return struct(point.alias("point"), original_point.alias("original_point"))

    is_run_start = start > lag(end, default=0).over(doc_window)
    is_run_end = nvl(end < lead(start).over(doc_window), lit(True))
    boundaries = array(
        when(is_run_start, make_boundary(-start, -original_start)),
        when(is_run_end, make_boundary(end, original_end)),
    )
    return excerpts.select(
        "copy.doc_id",
        col("original.doc_id").alias("original_id"),
        boundaries.alias("found"),
    ).select("doc_id", "original_id", inline(array_compact("found")))


def _extract_margins(n_words: int, chunk: pa.RecordBatch) -> Columns:
    """Extract the margin at each of the ``points``. Backward margins are byte-reversed."""
    margins = []
    for text, doc_points in zip(
        chunk["text"].cast(pa.binary()).to_pylist(), chunk["points"].to_pylist()
    ):
        reversed_text = text[::-1]
        for point in doc_points:
            data, start = (
                (text, point) if point > 0 else (reversed_text, len(text) + point)
            )
            margins.append(_next_words(data, start, n_words))
    points, offsets = unpack_list_array(chunk["points"])
    return {
        "doc_id": chunk["doc_id"].take(offsets_to_row_indices(offsets)),
        "point": points,
        "margin": margins,
    }


def _match_common_prefix(batch: pa.RecordBatch) -> Columns:
    """Return the byte range of the leading words each ``margin`` shares with ``original_margin``."""

    def count_prefix_bytes(margin: bytes, original_margin: bytes) -> int:
        n_words = len(
            commonprefix([margin.lower().split(), original_margin.lower().split()])
        )
        return len(_next_words(margin, 0, n_words))

    margins = (to_string_list(batch[name]) for name in ("margin", "original_margin"))
    lengths = np.fromiter(map(count_prefix_bytes, *margins), np.int64)
    points = batch["point"].to_numpy()
    packed_ranges = pack_ranges(
        np.where(points > 0, points, -points - lengths), lengths
    )
    return {
        "doc_id": batch["doc_id"].filter(lengths > 0),
        "place": packed_ranges[lengths > 0],
    }


def _next_words(data: bytes, start: int, n_words: int) -> bytes:
    """Return up to ``n_words`` words from offset ``start``, each with its leading whitespace."""
    return re.compile(rb"(?:\s++\S++){0,%d}" % n_words).match(data, start)[0]
