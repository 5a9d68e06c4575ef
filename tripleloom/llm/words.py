"""Tokenize batches of texts into words and word shingles.

A word is a maximal run of characters other than ASCII whitespace. A shingle is ``n`` consecutive
ASCII-lowercased words. A text with 1 to ``n - 1`` words yields a single shingle of all its words.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripleloom.llm.arrays import (
    unpack_list_array,
    mix64,
    lengths_to_offsets,
    distinct_mask,
    offsets_to_row_indices,
    concat_ranges,
    factorize,
    to_string_list,
)


class TokenizedTexts(NamedTuple):
    """The flattened tokens of all texts, encoded as indices into ``vocabulary``."""

    numbers: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens, offsets = unpack_list_array(pc.ascii_split_whitespace(texts))
    token_ids, vocabulary = factorize(tokens)
    is_word = token_ids != vocabulary.index("").as_py()
    return TokenizedTexts(
        token_ids[is_word], lengths_to_offsets(is_word)[offsets], vocabulary
    )


def compute_digests(texts: pa.Array) -> list[bytes]:
    """Compute a 128-bit cryptographic digest of each text for exact duplicate detection."""
    return [
        hashlib.sha256(text).digest()[:16]
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def shingle_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's 64-bit hash, stable across batches, and the per-text offsets."""
    tokenized, starts, offsets = _prepare_shingles(texts, n)
    vocab_bytes = [*to_string_list(tokenized.vocabulary.cast(pa.binary())), b""]
    token_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        tokenized.numbers
    ]
    shingles = token_hashes
    for shift in range(1, n):
        shingles = mix64(shingles[:-1]) + token_hashes[shift:]
    return mix64(shingles[starts]), offsets


def dense_shingle_ids(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `shingle_hashes`, but return collision-free ids that are valid only in this batch."""
    tokenized, starts, offsets = _prepare_shingles(texts, n)
    return (
        factorize_columns([tokenized.numbers[starts + shift] for shift in range(n)]),
        offsets,
    )


def factorize_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Assign a dense id to each distinct combination of values across columns of dense ids."""
    combined = columns[0]
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(combined.max(initial=0)) + 1) * base >= 2**63:
            combined = factorize(combined)[0]
        combined = combined * base + column
    return factorize(combined)[0]


def deduplicate_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate the output of `shingle_hashes` within each text."""
    keep_mask = distinct_mask(hashes + offsets_to_row_indices(offsets).view(np.uint64))
    return hashes[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _prepare_shingles(
    texts: pa.Array, n: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return tokens, shingle starts and shingle offsets, padding short texts with empty tokens."""
    token_ids, offsets, vocabulary = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(n - lengths, 0), 0)
    token_ids = np.insert(token_ids, np.repeat(offsets[1:], padding), len(vocabulary))
    offsets = lengths_to_offsets(lengths + padding)
    counts = np.maximum(lengths + padding - n + 1, 0)
    return (
        TokenizedTexts(token_ids, offsets, vocabulary),
        concat_ranges(offsets[:-1], counts),
        lengths_to_offsets(counts),
    )
