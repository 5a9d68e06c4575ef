"""Remove near-duplicate paragraphs across documents using MinHash LSH.

A paragraph is a single line. Paragraphs that share a band of their MinHash signatures are
candidates, and candidates whose exact Jaccard similarity meets the threshold are clustered into
connected components. Each cluster is kept in its first document and removed from all others.

Paragraph similarity misses a passage pasted into the middle of otherwise different paragraphs. Each
document therefore also yields *excerpts*: word sequences that start at a minimizer, the shingle
with the smallest hash in a sliding window. Excerpts are content-defined, so all copies of a long
passage yield the same ones, covering everything but its ends. They have a single band and cluster
only on exact matches. `extend_passage_matches` then finds the ends by comparing adjacent words.
"""

from __future__ import annotations

import hashlib
import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    nvl,
    octet_length,
    struct,
)

from tripleloom.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_runs,
    sliding_minimum,
)
from tripleloom.llm.batches import Columns, iter_chunks, map_batches, map_texts
from tripleloom.llm.collisions import KeyBatch, find_colliding_keys
from tripleloom.llm.linking import Similarity, find_similar_components
from tripleloom.llm.passage_ends import extend_passage_matches
from tripleloom.llm.spans import (
    SPANS_SCHEMA,
    remove_text_spans,
    locate_ranges,
    pack_ranges,
    spans_by_document,
    unpacked,
)
from tripleloom.llm.tables import (
    document_texts,
    join_texts,
    find_exact_duplicates,
    store,
    update_texts,
)
from tripleloom.llm.words import shingle_hashes
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import materialize_lookup_table, materialize_with_cleanup

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Rough estimate, used only to size the key shuffle.
_BYTES_PER_KEY = 24


@dataclass(frozen=True)
class ParagraphRules:
    """Paragraph deduplication settings. Paragraphs under ``min_words`` words are never matched.

    A pair exactly at the similarity threshold is detected with probability ``recall``, and more
    similar pairs with higher probability. An exact duplicate of ``passage_words`` words is always
    detected, regardless of position.
    """

    similarity: Similarity = Similarity()
    min_words: int = 20
    passage_words: int = 50
    recall: float = 0.999
    max_hashes: int = 32

    def __post_init__(self):
        if min(self.min_words, self.passage_words // 2) < self.similarity.shingle_words:
            raise ValueError("paragraphs and halves of passages must hold a shingle")

    @property
    def excerpt_words(self) -> int:
        """The excerpt length in words: the minimum that guarantees a passage's excerpts overlap."""
        return self.passage_words // 2 + 1

    def banding(self) -> tuple[int, int]:
        """Return the most selective (band count, hashes per band) that meets the target recall."""
        for band_width in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.similarity.threshold**band_width
            n_bands = (
                math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
            )
            if n_bands * band_width <= self.max_hashes:
                return n_bands, band_width
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def find_duplicate_paragraphs(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Return the ``doc_id`` and byte ``spans`` to remove for each document with duplicate text.

    A paragraph span includes trailing whitespace. A passage span runs from its first word to its
    last, as far as it matches the first document containing its outermost excerpts. Duplicates
    within a single document are kept, as are null or short texts.
    """

    def compute_spans() -> DataFrame:
        texts = document_texts(docs)
        parts = _find_candidate_parts(texts, rules)
        exact_duplicates = store(find_exact_duplicates(parts, "id"), "copies")
        paragraphs = parts.filter(col("text").isNotNull()).join(
            exact_duplicates, "id", "left_anti"
        )
        postings = paragraphs.select("id", explode("keys").alias("bucket"), lit(True))
        clusters = find_similar_components(
            postings.toDF("id", "bucket", "probes"),
            parts.select("id", "text").dropna(),
            rules.similarity,
        )
        clustered_duplicates = spread_join(
            exact_duplicates,
            clusters.withColumnRenamed("node", "original"),
            "original",
            "left",
        ).select("id", nvl("component", "original"))
        duplicates = clusters.union(clustered_duplicates).toDF("copy", "original")
        duplicates = store(
            duplicates.filter(col("copy.doc_id") != col("original.doc_id")), "repeats"
        )
        margin_words = rules.passage_words - rules.excerpt_words
        ranges_to_remove = (
            duplicates.select("copy.doc_id", "copy.place")
            .union(
                extend_passage_matches(
                    duplicates.filter("copy.is_excerpt"), texts, margin_words
                )
            )
            .groupBy("doc_id")
            .agg(collect_list("place").alias("places"))
        )
        return map_batches(
            ranges_to_remove, partial(map, _ranges_to_spans), SPANS_SCHEMA
        )

    return materialize_lookup_table(
        materialize_with_cleanup(docs.sparkSession, compute_spans, "spans"), "spans"
    )


def remove_repeated_paragraphs(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Remove the spans found by `find_duplicate_paragraphs` from ``docs``."""
    return update_texts(
        docs, find_duplicate_paragraphs(docs, rules), remove_text_spans("text", "spans")
    )


def _find_candidate_parts(texts: DataFrame, rules: ParagraphRules) -> DataFrame:
    """Return paragraphs and excerpts with colliding ``keys``, plus a ``digest`` of their words.

    Only paragraphs keep their ``text``. The ``id`` sorts by document, then by position.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    collisions = (
        find_colliding_keys(
            texts,
            lambda batches: map(partial(_keys, rules), iter_chunks(batches)),
            n_bytes // _BYTES_PER_KEY,
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("place", "key")).alias("found"))
    )
    parts = map_texts(
        join_texts(store(collisions, "colliding"), texts),
        _extract_parts,
        "doc_id long, place long, is_excerpt boolean, digest binary, text string, keys array<long>",
    )
    part_id = struct("doc_id", "place", "is_excerpt").alias("id")
    return store(parts.select(part_id, "digest", "text", "keys"), "parts")


def _keys(rules: ParagraphRules, chunk: pa.RecordBatch) -> KeyBatch:
    """Compute paragraph band keys (always even) and excerpt keys (always odd)."""
    shingle_words = rules.similarity.shingle_words
    data, offsets = unpack_binary_array(chunk["text"])
    starts, ends = _word_bounds(data, offsets)
    word_offsets = starts.searchsorted(offsets)
    rows = offsets_to_row_indices(word_offsets)
    shingles, shingle_offsets = shingle_hashes(chunk["text"], shingle_words)
    # Per-document offset from a word's index to the index of the shingle starting at that word.
    word_to_shingle = shingle_offsets - word_offsets

    line_bounds = np.union1d(
        word_offsets, starts.searchsorted(np.flatnonzero(data == ord("\n")))
    )
    long_enough = np.diff(line_bounds) >= rules.min_words
    start_words = line_bounds[:-1][long_enough]
    end_words = line_bounds[1:][long_enough]
    counts = end_words - start_words - shingle_words + 1
    bands = _band_keys(
        shingles[
            concat_ranges(start_words + word_to_shingle[rows[start_words]], counts)
        ],
        counts,
        rules,
    )
    line_ends = np.minimum(
        np.append(starts, len(data))[end_words], offsets[rows[start_words] + 1]
    )

    excerpt_words = rules.excerpt_words
    minimizers = _select_minimizers(
        shingles,
        shingle_offsets,
        rules.passage_words - excerpt_words + 1,
        excerpt_words - shingle_words,
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), shingles))
    excerpt_starts = (
        minimizers
        - word_to_shingle[shingle_offsets.searchsorted(minimizers, "right") - 1]
    )

    part_starts = np.concatenate([np.tile(start_words, len(bands)), excerpt_starts])
    end_bytes = np.concatenate(
        [np.tile(line_ends, len(bands)), ends[excerpt_starts + excerpt_words - 1]]
    )
    start_bytes = starts[part_starts]
    rows = rows[part_starts]
    return KeyBatch(
        np.concatenate(
            [
                bands.ravel() << 1,
                (
                    prefix_sums[minimizers + excerpt_words - shingle_words + 1]
                    - prefix_sums[minimizers]
                )
                | 1,
            ]
        ),
        chunk["doc_id"].to_numpy()[rows],
        pack_ranges(start_bytes - offsets[rows], end_bytes - start_bytes),
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = _IS_SPACE[data]
    space_before = np.append(True, is_space)
    space_after = np.append(is_space, True)
    space_before[offsets] = space_after[offsets] = True
    is_first_byte = space_before[:-1] & ~is_space
    is_last_byte = space_after[1:] & ~is_space
    return np.flatnonzero(is_first_byte), np.flatnonzero(is_last_byte) + 1


def _band_keys(
    shingles: np.ndarray, counts: np.ndarray, rules: ParagraphRules
) -> np.ndarray:
    """Hash each band of the MinHash signatures, returning keys indexed by (band, paragraph)."""
    n_bands, band_width = rules.banding()
    multipliers = (mix64(np.arange(1, n_bands * band_width + 1)) | 1).astype(np.uint32)
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1]
    keys = np.zeros((n_bands, len(counts)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(values * multiplier, starts)
        keys[i // band_width] = mix64(keys[i // band_width] + min_hashes + (i << 32))
    return keys


def _select_minimizers(
    shingles: np.ndarray, offsets: np.ndarray, window_size: int, margin: int
) -> np.ndarray:
    """Return sliding-window minimizer indices, excluding each text's last ``margin`` shingles."""
    ranks = shingles & 0xFFFFFFFF_00000000 | np.arange(len(shingles), dtype=np.uint64)
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size - margin + 1, 0)
    )
    minimizers = (sliding_minimum(ranks, window_size)[window_starts] & 0xFFFFFFFF).view(
        np.int64
    )
    return minimizers[find_runs(minimizers)[0]]


def _extract_parts(chunk: pa.RecordBatch) -> Columns:
    collisions, offsets = unpack_list_array(chunk["found"])
    packed_ranges = collisions.field("place").to_numpy()
    keys = collisions.field("key").to_numpy()
    starts, ends = unpacked(build_list_array(packed_ranges, offsets))
    group_keys = np.array([keys & 1, ends, starts])
    order = np.lexsort(group_keys)
    group_offsets = np.flatnonzero(
        np.diff(group_keys[:, order], prepend=-1, append=-1).any(axis=0)
    )
    first_indices = order[group_offsets[:-1]]
    rows, starts, ends = locate_ranges(starts[first_indices], ends[first_indices])
    data = chunk["text"].cast(pa.binary()).to_pylist()
    is_excerpt = keys[first_indices] & 1 == 1
    digests, texts = [], []
    for row, start, end, excerpt_flag in np.array(
        [rows, starts, ends, is_excerpt]
    ).T.tolist():
        part = data[row][start:end]
        normalized = b" ".join(part.lower().split())
        digests.append(hashlib.sha256(bytes([excerpt_flag]) + normalized).digest()[:16])
        texts.append(None if excerpt_flag else part.decode(errors="ignore"))
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "place": packed_ranges[first_indices],
        "is_excerpt": is_excerpt,
        "digest": digests,
        "text": texts,
        "keys": build_list_array(keys[order], group_offsets),
    }


def _ranges_to_spans(batch: pa.RecordBatch) -> Columns:
    return spans_by_document(batch["doc_id"], *unpacked(batch["places"]))
