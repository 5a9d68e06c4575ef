"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions and
are interleaved so that each cell holds one bit per language. The bitwise AND of an n-gram's cells
gives a bitmask of the languages that contain it. The predicted language is the one that matches the
most n-grams in a text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    shiftrightunsigned,
)

from tripleloom.llm.arrays import mix64, lengths_to_offsets, offsets_to_row_indices
from tripleloom.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    iter_chunks,
    map_batches,
    map_texts,
)
from tripleloom.llm.tables import store, select_texts

UNDETERMINED = "und"
# A filter has 2**20 bits, so the broadcast model takes 1 MB per eight languages, up to 64 MB.
MAX_LANGUAGES = 512
_FILTER_INDEX_BITS = 20
_NUM_HASHES = 3
_PADDING = "  "


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, with ``languages`` sorted by descending training data size.

    The language at index n is stored in bit n % 8 of row n // 8 of ``cells``.
    """

    languages: list[str]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate each language's false positive rate from the fraction of filter bits set."""
        lang_indices = range(len(self.languages))
        return (
            np.array([np.mean(self.cells[n // 8] >> n % 8 & 1) for n in lang_indices])
            ** _NUM_HASHES
        )


def fit_language_filters(
    docs: DataFrame, min_share: float = 1e-5, min_relative_share: float = 0.2
) -> LanguageFilters:
    """Build the Bloom filters from the n-gram counts of rows with non-null ``text`` and ``lang``.

    An n-gram is added to a language's filter if its relative frequency in that language is at
    least ``min_share``, and at least ``min_relative_share`` times its highest relative frequency
    in any language. The first threshold bounds the number of n-grams per filter. The second
    excludes foreign-language quotations and mislabelled documents.
    """
    labelled = docs.select("lang", "text").dropna()
    counts = map_batches(labelled, _count_ngrams, "lang string, gram long, n long")
    counts = store(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "n-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals_by_lang = dict(totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(totals_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    cells = np.zeros(
        (math.ceil(len(totals_by_lang) / 8), 1 << _FILTER_INDEX_BITS), np.uint8
    )
    if totals_by_lang:
        lang_index = (array_position(lit(list(totals_by_lang)), col("lang")) - 1).cast(
            "int"
        )
        share, ngram = col("share"), col("gram")
        probes = [
            shiftrightunsigned(ngram, i * _FILTER_INDEX_BITS)
            for i in range(_NUM_HASHES)
        ]
        cell_masks = (
            counts.withColumn("number", lang_index)
            .withColumn(
                "share", col("n") / get(lit(list(totals_by_lang.values())), "number")
            )
            .filter(share >= min_share)
            .withColumn("largest", F.max(share).over(Window.partitionBy(ngram)))
            .filter(share >= min_relative_share * col("largest"))
            .select("number", explode(array(*probes)).alias("probe"))
            .groupBy(expr("number div 8"), pmod("probe", lit(1 << _FILTER_INDEX_BITS)))
            .agg(expr("bit_or(shiftleft(1, number % 8))"))
        )
        rows, columns, masks = map(np.asarray, cell_masks.toArrow().columns)
        cells[rows, columns] = masks
    return LanguageFilters(list(totals_by_lang), cells)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the estimated fraction of the text's n-grams in the predicted language. Null texts
    and texts with no letters are `UNDETERMINED` with score 0, as are all texts if the model has no
    languages. Ties go to the language with more training text.
    """
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)
    labels = pa.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positive_rates()

    def predict_chunk(chunk: pa.RecordBatch) -> Columns:
        hits, ngram_counts = _count_hits(chunk["text"], broadcast_cells.value)
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None]
        undetermined_scores = np.where(ngram_counts > 0, -np.inf, np.inf)
        scores = np.column_stack(
            [(hit_rates - fp_rates) / (1 - fp_rates), undetermined_scores]
        )
        return {
            "doc_id": chunk["doc_id"],
            "lang_pred": labels.take(np.maximum(scores, 0).argmax(axis=1)),
            "score": np.minimum(scores[:, :-1].max(axis=1, initial=0), 1),
        }

    return map_texts(
        select_texts(docs), predict_chunk, "doc_id long, lang_pred string, score double"
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (row indices, hashes) for each 2-gram with a letter and its enclosing 4-gram.

    Texts are lowercased and padded, and every non-letter maps to the same blank character.
    """
    padded = pc.binary_join_element_wise(_PADDING, pc.utf8_lower(texts), _PADDING, "")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    code_points = np.frombuffer(
        "".join(padded.to_pylist()).encode("utf-32-le"), np.uint32
    )
    for start in range(0, len(code_points) - 3, CHUNK_BYTES):
        block = code_points[start : start + CHUNK_BYTES + 3].astype(np.int64)
        char_map = np.bincount(block)
        distinct_code_points = np.flatnonzero(char_map)
        char_map[distinct_code_points] = [
            cp if chr(cp).isalpha() else 0 for cp in distinct_code_points
        ]
        letters = char_map[block].view(np.uint64)
        # Blanks are encoded as 0, and a bigram of two blanks also hashes to 0.
        bigram_hashes = mix64(letters[:-1] << 32 | letters[1:])
        row_indices = offsets_to_row_indices(
            offsets.clip(start, start + len(block) - 3) - start
        )
        has_letter = bigram_hashes[1:-1] != 0
        yield row_indices[has_letter], bigram_hashes[1:-1][has_letter]
        yield row_indices[has_letter], mix64(
            (bigram_hashes[:-2] * 3 + bigram_hashes[2:])[has_letter]
        )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in iter_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                for _, hashes in _hash_ngrams(chunk["text"]):
                    distinct_hashes, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": distinct_hashes,
                        "n": counts,
                    }


def _count_hits(texts: pa.Array, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    hits = np.zeros((len(texts), len(cells), 8))
    ngram_counts = np.zeros(len(texts), np.int64)
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    for row_indices, hashes in _hash_ngrams(texts):
        ngram_counts += np.bincount(row_indices, minlength=len(texts))
        shifts = range(0, _NUM_HASHES * _FILTER_INDEX_BITS, _FILTER_INDEX_BITS)
        probes = [
            (hashes >> shift & (1 << _FILTER_INDEX_BITS) - 1).view(np.int64)
            for shift in shifts
        ]
        for group_index, filter_group in enumerate(cells):
            masks = np.bitwise_and.reduce([filter_group[probe] for probe in probes])
            mask_counts = np.bincount(
                row_indices << 8 | masks, minlength=len(texts) << 8
            )
            hits[:, group_index] += mask_counts.reshape(-1, 256) @ mask_to_bits
    return hits.reshape(len(texts), -1), ngram_counts
