"""Text statistics for quality rules, and derived ratios used as model features."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from tripleloom.llm.arrays import (
    unpack_binary_array,
    unpack_list_array,
    distinct_mask,
    offsets_to_row_indices,
    factorize,
)
from tripleloom.llm.batches import Columns, map_texts
from tripleloom.llm.tables import select_texts
from tripleloom.llm.words import split_words, factorize_columns

# Byte values for each character count. A UTF-8 code point has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "n_spaces": string.whitespace.encode(),
    "n_chars": bytes([*range(0x80), *range(0xC0, 0x100)]),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_ends": b".!?",
}
_COUNTS = (
    *_BYTE_CLASSES,
    *("n_words", "word_chars", "n_distinct_words", "n_top_word", "n_short_words"),
    *("n_repeat_words", "n_lines", "n_dup_lines"),
)
_SHORT_WORD_LENGTH = 3
_REPEAT_WORDS = 3

# Numerator and denominator columns for each ratio.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "sentence_ends": ("n_sentence_ends", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "repeat_words": ("n_repeat_words", "n_words"),
    "dup_lines": ("n_dup_lines", "n_lines"),
    "line_ends": ("n_lines", "n_words"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and counts over its full text; all 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines
    are ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts
    words in a trigram that occurs more than once in the text. ``n_top_word`` is the frequency of
    the most common word.
    """
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_COUNTS))
    return map_texts(select_texts(docs), _compute_counts, schema)


def ratio(name: str) -> Column:
    """Compute one of the `RATIOS` from `text_statistics` columns; 0 if the denominator is 0."""
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(col(denominator), lit(1))


def feature_matrix(features: pa.Array | pa.ChunkedArray, n_features: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(features), np.float64).reshape(-1, n_features)


def make_predict_udf(
    predict: Callable[[np.ndarray], np.ndarray], n_features: int
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``predict`` to the `feature_matrix` of each batch."""

    @arrow_udf("double")
    def predict_udf(features: pa.Array) -> pa.Array:
        return pa.array(predict(feature_matrix(features, n_features)))

    return predict_udf


def with_quality_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep labelled rows and add ``is_good``, true if all their ``quality`` labels are 1."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(col("quality") == 1).alias("is_good")
    )
    return df.join(doc_labels.dropna(), "doc_id")


def _compute_counts(chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"]
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return counts | {
        "doc_id": chunk["doc_id"],
        "word_chars": counts["n_chars"] - counts["n_spaces"],
    }


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack_binary_array(texts)
    histogram = np.bincount(
        offsets_to_row_indices(offsets) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)
    return {
        name: histogram[:, list(byte_values)].sum(1)
        for name, byte_values in _BYTE_CLASSES.items()
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_ids, offsets, vocabulary = split_words(texts)
    rows = offsets_to_row_indices(offsets)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(rows[mask], minlength=len(texts))

    terms, frequencies = np.unique(rows << 32 | word_ids, return_counts=True)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, terms >> 32, frequencies)

    shifts = range(_REPEAT_WORDS)
    starts = np.flatnonzero(rows[: 1 - _REPEAT_WORDS] == rows[_REPEAT_WORDS - 1 :])
    ngram_ids = factorize_columns(
        [rows[starts], *(word_ids[starts + shift] for shift in shifts)]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[np.add.outer(starts[np.bincount(ngram_ids)[ngram_ids] > 1], shifts)] = (
        True
    )
    return {
        "n_words": np.diff(offsets),
        "n_distinct_words": np.bincount(terms >> 32, minlength=len(texts)),
        "n_top_word": top_word_counts,
        "n_short_words": count_per_text(
            (pc.utf8_length(vocabulary).to_numpy() <= _SHORT_WORD_LENGTH)[word_ids]
        ),
        "n_repeat_words": count_per_text(is_repeated),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = unpack_list_array(pc.split_pattern(texts, "\n"))
    line_ids, distinct_lines = factorize(lines)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[line_ids]
    rows = offsets_to_row_indices(offsets)[has_word]
    line_ids = line_ids[has_word]
    is_duplicate = ~distinct_mask(rows << 32 | line_ids)
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[is_duplicate], minlength=len(texts)),
    }
