"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

Candidate filtering follows Deng et al., "An Efficient Partition Based Method for Exact Set
Similarity Joins" (2015). Similar sets differ in at most H shingles, where H depends on their sizes.
Sets in the same size band hash-partition their shingles into the same segments. Each set allocates
a budget of 0, 1 or 2 per segment, for a total of H + 1. By the pigeonhole principle, any similar
set differs from it in some segment by less than that segment's budget, so their subsets there are
equal or one deletion apart. The budget is allocated to the shortest posting lists, which prevents
boilerplate from generating candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    nvl,
    posexplode,
    row_number,
    sign,
    struct,
    when,
)

from tripleloom.llm.arrays import (
    unpack_list_array,
    build_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tripleloom.llm.batches import Batches, Columns, map_texts
from tripleloom.llm.collisions import KeyBatch, find_colliding_keys
from tripleloom.llm.linking import (
    Similarity,
    find_similar_components,
    find_similar_pairs,
)
from tripleloom.llm.tables import (
    document_texts,
    find_exact_duplicates,
    deduplicate_by_doc_id,
    store,
    exclude_documents,
)
from tripleloom.llm.words import deduplicate_shingles, compute_digests, shingle_hashes
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import materialize_lookup_table, materialize_with_cleanup

# Maximum set size (inclusive) for each size band.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)
_SIGNATURE_SCHEMA = (
    "doc_id long, band long, is_home boolean, n_shingles long, digest binary, budget long, "
    "n_segments long, subsets array<long>"
)


def jaccard_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ID in the document's connected component, including its own.
    Null or blank texts have no shingles and match nothing. A text shorter than the shingle size
    is treated as a single shingle.
    """

    def build_components() -> DataFrame:
        index = _SegmentIndex(document_texts(docs), similarity)
        components = find_similar_components(*index.candidates(), similarity)
        return (
            index.membership()
            .transform(
                spread_join,
                components.toDF("original", "component"),
                "original",
                "left",
            )
            .select(
                "doc_id",
                "n_shingles",
                nvl("component", "original").alias("component_id"),
            )
        )

    return materialize_with_cleanup(docs.sparkSession, build_components, "components")


def jaccard_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping to canonical documents.

    The first DataFrame has a ``source`` ID and a smaller ``target`` ID for each pair. The second
    maps each ``doc_id`` to its ``n_shingles`` and ``original``: the first document with the same
    text, which represents it in the pairs.
    """
    index = _SegmentIndex(document_texts(docs), similarity)
    return find_similar_pairs(*index.candidates(), similarity), index.membership()


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` in each component."""
    duplicates = jaccard_components(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    return exclude_documents(deduplicate_by_doc_id(docs), duplicates)


class _SegmentIndex:
    """Inverted index over each document's per-segment shingle subsets.

    A pair is compared in the size band of its smaller set. Each document therefore has a row in
    its own band (``is_home``) and in every lower band that could contain a match.
    """

    def __init__(self, texts: DataFrame, similarity: Similarity):
        self._texts, self._similarity = texts, similarity
        self._signed = store(
            map_texts(
                texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            ),
            "subsets",
        )
        self._homes = self._signed.filter("is_home")
        exact_duplicates = find_exact_duplicates(
            self._homes.filter("n_shingles > 0"), "doc_id"
        )
        self._copies = materialize_lookup_table(exact_duplicates, "copies")

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and canonical document (``original``)."""
        return self._homes.join(self._copies, "doc_id", "left").select(
            "doc_id", "n_shingles", nvl("original", "doc_id").alias("original")
        )

    def candidates(self) -> tuple[DataFrame, DataFrame]:
        """Return the postings and texts `linking` needs to find all similar canonical documents."""
        candidates = self._suspects()
        candidate_ids = materialize_lookup_table(
            candidates.select("doc_id"), "suspect-ids"
        )
        texts = store(
            self._texts.join(candidate_ids, "doc_id", "left_semi"), "suspect-texts"
        )
        build_postings = partial(self._postings, candidates, texts)
        postings = materialize_with_cleanup(
            texts.sparkSession, build_postings, "postings"
        )
        return postings, texts.withColumnRenamed("doc_id", "id")

    def _suspects(self) -> DataFrame:
        """Return candidate signatures: those with fewer unique subsets than their budget."""
        signatures = self._signed.filter("n_shingles > 0").join(
            self._copies, "doc_id", "left_anti"
        )
        n_subsets = self._signed.agg(F.sum("n_segments")).first()[0] or 0
        candidate_stats = (
            find_colliding_keys(
                signatures.select("doc_id", "band", "subsets"), _subset_keys, n_subsets
            )
            .groupBy("doc_id", col("place").alias("band"))
            .agg(count("*").alias("n_shared"))
            .join(self._signed.drop("subsets"), ["doc_id", "band"])
            .filter(col("n_segments") - col("n_shared") < col("budget"))
        )
        candidate_keys = materialize_lookup_table(
            store(candidate_stats.select("doc_id", "band"), "shared"), "shared"
        )
        candidates = self._signed.join(candidate_keys, ["doc_id", "band"], "left_semi")
        return store(
            candidates.select("doc_id", "band", "budget", "subsets").distinct(),
            "suspects",
        )

    def _postings(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Build the inverted index postings, flagging those that probe their bucket.

        Bucket ``s`` indexes the documents that have subset ``s``. Bucket ``~s`` indexes the
        documents with a subset that equals ``s`` after one deletion.
        """
        segments = candidates.select(
            "doc_id", "band", "budget", posexplode("subsets").alias("segment", "subset")
        )
        subset_counts = segments.groupBy("subset", "band", "segment").agg(
            count("*").alias("n_holders"), F.min("doc_id").alias("doc_id")
        )
        subset_counts = store(subset_counts, "lists")
        neighbours = store(self._neighbours(subset_counts, texts), "neighbours")
        allocations = store(
            _allocate_budgets(
                segments, _estimate_subset_costs(subset_counts, neighbours)
            ),
            "allocated",
        )

        def make_posting(bucket, is_probe):
            return struct(bucket.alias("bucket"), is_probe.alias("probes"))

        subset = col("subset")
        smaller = col("smaller")
        probes_near = col("probes_near")
        postings = array(
            make_posting(subset, col("probes_equal")),
            when(probes_near, make_posting(bitwise_not(subset), probes_near)),
            when(probes_near, make_posting(smaller, probes_near)),
            make_posting(bitwise_not(smaller), lit(False)),
        )
        return (
            spread_join(
                allocations, neighbours.select("subset", "smaller"), "subset", "left"
            )
            .select(col("doc_id").alias("id"), inline(postings))
            .filter(col("bucket").isNotNull())
        )

    def _neighbours(self, subset_counts: DataFrame, texts: DataFrame) -> DataFrame:
        """Return (``subset``, ``smaller``) pairs one deletion apart, with their document counts.

        Deletions are generated once per subset, from the document with the smallest ID.
        """
        assigned_segments = subset_counts.groupBy("doc_id", "band").agg(
            collect_list(struct("segment", "n_holders")).alias("duties")
        )
        deletions = map_texts(
            assigned_segments.join(texts, "doc_id"),
            partial(_deletion_neighbours, self._similarity),
            "subset long, smaller long, n_holders long",
        )
        indexed_subsets = subset_counts.select(
            col("subset").alias("smaller"), col("n_holders").alias("n_smaller")
        )
        return spread_join(deletions, indexed_subsets, "smaller")


def _estimate_subset_costs(
    subset_counts: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Count other sets with the same ``subset`` (``n_equal``) or a neighbour of it (``n_near``)."""
    return (
        subset_counts.select(
            "subset", (col("n_holders") - 1).alias("n_equal"), lit(0).alias("n_near")
        )
        .union(neighbours.select("subset", lit(0), "n_smaller"))
        .union(neighbours.select("smaller", lit(0), "n_holders"))
        .filter("n_equal + n_near > 0")
        .groupBy("subset")
        .agg(F.sum("n_equal").alias("n_equal"), F.sum("n_near").alias("n_near"))
    )


def _allocate_budgets(segments: DataFrame, costs: DataFrame) -> DataFrame:
    """Allocate each set's budget greedily by cost, taking a segment's first unit before its second.

    A set whose entire budget goes to empty posting lists has no match and is pruned from the index.
    """
    n_equal = col("n_equal")
    n_near = col("n_near")
    unit_costs = array(n_equal, greatest(n_equal, n_near))
    doc_band_window = Window.partitionBy("doc_id", "band")
    is_allocated = row_number().over(
        doc_band_window.orderBy("cost", "unit", "subset")
    ) <= col("budget")
    return (
        spread_join(segments, costs, "subset", "left")
        .fillna(0, ["n_equal", "n_near"])
        .withColumn(
            "n_free",
            F.sum((n_equal == 0).cast("int") * (2 - sign(n_near))).over(
                doc_band_window
            ),
        )
        .filter((col("n_free") < col("budget")))
        .select("*", posexplode(unit_costs).alias("unit", "cost"))
        .withColumn("spent", is_allocated)
        .filter(n_equal + n_near > 0)
        .groupBy("doc_id", "band", "subset")
        .agg(
            F.max(col("spent") & (n_equal > 0)).alias("probes_equal"),
            F.min(col("spent") & (n_near > 0)).alias("probes_near"),
        )
    )


def _compute_signatures(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    numerator, denominator = similarity.ratio
    shingles, offsets = deduplicate_shingles(
        *shingle_hashes(chunk["text"], similarity.shingle_words)
    )
    sizes = np.diff(offsets)
    home_band = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    min_band = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * numerator // denominator))
    bands = concat_ranges(min_band, home_band - min_band + 1)
    row_indices = offsets_to_row_indices(lengths_to_offsets(home_band - min_band + 1))
    sizes = sizes[row_indices]
    is_home = bands == home_band[row_indices]
    max_match_size = np.where(
        is_home, sizes * denominator // numerator, _BAND_UPPER_BOUNDS[bands]
    )
    shingles = shingles[concat_ranges(offsets[row_indices], sizes)]
    subsets, segment_offsets, _ = _partition_shingles(
        similarity, shingles, sizes, bands
    )
    return {
        "doc_id": chunk["doc_id"].take(row_indices),
        "band": bands,
        "is_home": is_home,
        "n_shingles": sizes,
        "digest": pa.array(compute_digests(chunk["text"])).take(row_indices),
        "budget": (denominator - numerator)
        * (sizes + max_match_size)
        // (denominator + numerator)
        + 1,
        "n_segments": np.diff(segment_offsets),
        "subsets": build_list_array(subsets.view(np.int64), segment_offsets),
    }


def _partition_shingles(
    similarity: Similarity, shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-segment subset keys, each set's offset into them, and each shingle's segment.

    Keys are sums of hashes, so a shingle can be deleted by subtracting its hash. Each band has a
    few more segments than its maximum budget, so every set can skip its most frequent subsets.
    """
    numerator, denominator = similarity.ratio
    max_differences = (denominator - numerator) * _BAND_UPPER_BOUNDS[bands] // numerator
    n_segments = max_differences + max_differences // 6 + 2
    offsets = lengths_to_offsets(n_segments)
    subsets = mix64(
        (np.repeat(bands + 1, n_segments) << 40) + concat_ranges(0, n_segments)
    )
    segments = (shingles >> 1).view(np.int64) % np.repeat(n_segments, sizes)
    segments += np.repeat(offsets[:-1], sizes)
    np.add.at(subsets, segments, mix64(shingles))
    return subsets, offsets, segments


def _subset_keys(batches: Batches) -> Iterator[KeyBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            chunk = batch[start : start + 1000]
            subsets, offsets = unpack_list_array(chunk["subsets"])
            doc_id, band = (
                chunk[name].to_numpy()[offsets_to_row_indices(offsets)]
                for name in ("doc_id", "band")
            )
            yield KeyBatch(subsets.to_numpy().view(np.uint64), doc_id, band)


def _deletion_neighbours(similarity: Similarity, chunk: pa.RecordBatch) -> Columns:
    shingles, offsets = deduplicate_shingles(
        *shingle_hashes(chunk["text"], similarity.shingle_words)
    )
    bands = chunk["band"].to_numpy()
    subsets, segment_offsets, segments = _partition_shingles(
        similarity, shingles, np.diff(offsets), bands
    )
    assignments, assignment_offsets = unpack_list_array(chunk["duties"])
    doc_counts = np.zeros(len(subsets), np.int64)
    assigned_segments = (
        segment_offsets[offsets_to_row_indices(assignment_offsets)]
        + assignments.field("segment").to_numpy()
    )
    doc_counts[assigned_segments] = assignments.field("n_holders").to_numpy()
    is_assigned = doc_counts[segments] > 0
    segments = segments[is_assigned]
    return {
        "subset": subsets[segments].view(np.int64),
        "smaller": (subsets[segments] - mix64(shingles[is_assigned])).view(np.int64),
        "n_holders": doc_counts[segments],
    }
