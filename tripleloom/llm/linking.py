"""Exact Jaccard verification of candidate texts that an upstream filter has bucketed together.

The filter produces *postings*: rows with a ``bucket``, an ``id`` of any orderable type, and a
``probes`` flag indicating whether the text probes the bucket or is only indexed in it. Two texts
are candidates if they share a bucket that at least one of them probes.

Candidate pairs are never materialized as rows. Each bucket picks its most central text as leader,
and buckets with the same leader form a *block*, so near-duplicates are compared once rather than
once per bucket. Blocks are split into *tiles* of bounded size, and a task counts the shared
shingles within each tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripleloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_by_weight,
    concat_ranges,
    find_runs,
)
from tripleloom.llm.batches import Batches, Columns, map_batches, rebatch_by_key
from tripleloom.llm.tables import store
from tripleloom.llm.words import dense_shingle_ids
from tripleloom.operators.joins import spread_join
from tripleloom.operators.traversal import connected_components
from tripleloom.workspace import materialize_lookup_table

# A tile holds one or two strips (hash partitions of a block). Approximate size limits per strip:
STRIP_BYTES = 512 * 1024
STRIP_TEXTS = 256
# Shingles in more than _FREQUENT texts are counted by matrix products, _MATRIX_COLUMNS at a time.
_FREQUENT = 12
_MATRIX_COLUMNS = 2048

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their word shingles have a Jaccard similarity of at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def find_similar_components(
    postings: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``node`` connected to a smaller id, with the smallest such id as ``component``.

    ``texts`` maps each ``id`` to its ``text``. Every strip of a block is first compared with the
    leader. Texts that this pass connects to the leader are marked ``settled`` and need no further
    comparison with each other, so a cluster of near-duplicates takes linear work. Only the
    remaining texts are compared with the block's other strips.
    """
    members = _build_candidate_blocks(postings, texts)
    block_sizes = members.groupBy("leader").agg(
        _n_strips(col("weight")).alias("n_strips")
    )
    large_blocks = materialize_lookup_table(
        block_sizes.filter(col("n_strips") > 1), "wide-blocks"
    )
    n_strips = coalesce("n_strips", lit(1))
    strips = when(col("id") == col("leader"), _all_strips(n_strips)).otherwise(
        _assigned_strip(n_strips)
    )
    leader_tiles = (
        members.join(large_blocks, "leader", "left")
        .withColumn("strip", explode(strips))
        .withColumn("tile", xxhash64("leader", "strip"))
    )
    edges = store(
        _verify_candidates(leader_tiles, similarity, _spanning_edges), "links"
    )
    if not large_blocks.isEmpty():
        settled = edges.filter(col("target") == col("leader")).select(
            "leader", col("source").alias("id"), lit(True).alias("settled")
        )
        non_leaders = (
            members.join(large_blocks, "leader", "left_semi")
            .filter(col("id") != col("leader"))
            .join(settled, ["leader", "id"], "left")
            .fillna({"settled": False})
        )
        tiles = _assign_tiles(
            non_leaders,
            (expr("probes AND NOT settled"), lit(True)),
            (expr("probes AND settled"), expr("NOT probes AND NOT settled")),
        )
        edges = edges.union(_verify_candidates(tiles, similarity, _spanning_edges))
    return connected_components(edges)


def find_similar_pairs(
    postings: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return distinct matching pairs, with the larger id as ``source`` and the smaller as ``target``."""
    tiles = _assign_tiles(
        _build_candidate_blocks(postings, texts), (col("probes"), lit(True))
    )
    endpoint_cols = "source", "target"
    return (
        _verify_candidates(tiles, similarity, lambda later, earlier: (later, earlier))
        .filter(col("source") != col("target"))
        .select(
            greatest(*endpoint_cols).alias("source"),
            least(*endpoint_cols).alias("target"),
        )
        .distinct()
    )


def _build_candidate_blocks(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Group candidates into blocks by ``leader``, the bucket member with the most postings."""
    rank = -count("*").over(Window.partitionBy("id"))
    leaders = (
        postings.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(
            F.min(struct("rank", "id"))["id"].alias("leader"),
            (F.max("probes") & (F.min("id") != F.max("id"))).alias("has_candidates"),
        )
        .filter("has_candidates")
    )
    members = (
        spread_join(postings, leaders, "bucket")
        .groupBy("leader", "id")
        .agg(F.max("probes").alias("probes"))
        .join(texts, "id")
    )
    weight = greatest(octet_length("text"), lit(STRIP_BYTES // STRIP_TEXTS))
    return store(members.withColumn("weight", weight), "blocks")


def _n_strips(weight: Column) -> Column:
    return least(ceil(F.sum(weight) / STRIP_BYTES), count(weight))


def _assigned_strip(n_strips: Column) -> Column:
    return array(pmod(xxhash64("id"), n_strips))


def _all_strips(n_strips: Column) -> Column:
    return sequence(lit(0), n_strips - 1)


def _assign_tiles(
    members: DataFrame, *condition_pairs: tuple[Column, Column]
) -> DataFrame:
    """Tile the per-block cross product of the members matching each (left, right) condition pair."""
    side_tags = [
        when(condition, struct(lit(pair_idx).alias("product"), lit(side).alias("side")))
        for pair_idx, conditions in enumerate(condition_pairs)
        for side, condition in enumerate(conditions)
    ]
    tagged_members = members.select("*", inline(array_compact(array(*side_tags))))
    sides = [(col("side") == side, f"n_strips_{side}") for side in (0, 1)]
    strip_counts = (
        tagged_members.groupBy("leader", "product")
        .agg(
            *[
                _n_strips(when(on_side, col("weight"))).alias(name)
                for on_side, name in sides
            ]
        )
        .filter("n_strips_0 > 0 AND n_strips_1 > 0")
    )
    rows, columns = (
        when(on_side, _assigned_strip(col(name))).otherwise(_all_strips(col(name)))
        for on_side, name in sides
    )
    return (
        spread_join(tagged_members, strip_counts, ["leader", "product"])
        .withColumn("row", explode(rows))
        .withColumn("column", explode(columns))
        .withColumn("tile", xxhash64("leader", "product", "row", "column"))
    )


def _verify_candidates(
    tiles: DataFrame, similarity: Similarity, transform_edges: Callable[..., Pairs]
) -> DataFrame:
    """Find each tile's matches and apply ``transform_edges``. A leader sorts first in its tile."""
    pack_bytes = STRIP_BYTES

    def verify_batches(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile", pack_bytes):
            starts, lengths = find_runs(batch["tile"].to_numpy())
            weights = np.add.reduceat(batch["weight"].to_numpy(), starts)
            for start, end in pairwise(
                lengths_to_offsets(lengths)[split_by_weight(weights, pack_bytes)]
            ):
                chunk = batch[start:end]
                sources, targets = transform_edges(*_find_tile_edges(chunk, similarity))
                yield {
                    "leader": chunk["leader"].take(sources),
                    "source": chunk["id"].take(sources),
                    "target": chunk["id"].take(targets),
                }

    id_type = dict(tiles.dtypes)["id"]
    sorted_tiles = (
        tiles.select("tile", "leader", "id", "text", "weight")
        .repartition("tile")
        .sortWithinPartitions("tile", col("id") != col("leader"), "id")
    )
    return map_batches(
        sorted_tiles,
        verify_batches,
        f"leader {id_type}, source {id_type}, target {id_type}",
    )


def _find_tile_edges(chunk: pa.RecordBatch, similarity: Similarity) -> Pairs:
    """Return the (later, earlier) row indices of the matching pairs in each tile of ``chunk``."""
    n_rows = len(chunk)
    tile_ids = chunk["tile"].to_numpy()
    shingles, offsets = dense_shingle_ids(chunk["text"], similarity.shingle_words)
    entries = np.sort(shingles * n_rows + offsets_to_row_indices(offsets))
    shingles, rows = np.divmod(entries[find_runs(entries)[0]], n_rows)
    shared_counts = _count_shared_shingles(rows, *find_runs(shingles), n_rows)
    later, earlier = np.nonzero(
        np.tril((shared_counts > 0) & (tile_ids[:, None] == tile_ids), -1)
    )
    sizes = np.bincount(rows)
    intersection = shared_counts[later, earlier]
    numerator, denominator = similarity.ratio
    is_match = denominator * intersection >= numerator * (
        sizes[later] + sizes[earlier] - intersection
    )
    return later[is_match], earlier[is_match]


def _count_shared_shingles(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count co-occurrences of ``rows`` in sorted posting lists. Only the lower triangle is valid."""
    is_rare = (lengths > 1) & (lengths <= _FREQUENT)
    entries = concat_ranges(starts[is_rare], lengths[is_rare])
    list_starts = np.repeat(starts[is_rare], lengths[is_rare])
    n_earlier = entries - list_starts
    flat_indices = (
        np.repeat(rows[entries] * n_rows, n_earlier)
        + rows[concat_ranges(list_starts, n_earlier)]
    )
    shared_counts = np.bincount(flat_indices, minlength=n_rows**2).reshape(
        n_rows, n_rows
    )
    frequent = np.flatnonzero(lengths > _FREQUENT)
    for offset in range(0, len(frequent), _MATRIX_COLUMNS):
        list_ids = frequent[offset : offset + _MATRIX_COLUMNS]
        incidence = np.zeros((n_rows, len(list_ids)), np.float32)
        incidence[
            rows[concat_ranges(starts[list_ids], lengths[list_ids])],
            offsets_to_row_indices(lengths_to_offsets(lengths[list_ids])),
        ] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    return shared_counts


def _spanning_edges(later: np.ndarray, earlier: np.ndarray) -> Pairs:
    """Reduce the edges to one per non-root row, pointing to the first row of its component."""
    rows = np.arange(later.max(initial=0) + 1)
    roots = rows.copy()
    while (roots[later] != roots[earlier]).any():
        endpoint_roots = roots[later], roots[earlier]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return rows[roots != rows], roots[roots != rows]
