"""Encode documents as SentencePiece token ids and decode them back to text.

Each task normalizes its texts and splits them into words that start with the space marker. It
segments each distinct word once with a `PieceLattice`, then assembles each text's ids from them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripleloom.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    split_by_weight,
    factorize,
)
from tripleloom.llm.batches import Batches, Columns, iter_chunks, map_batches
from tripleloom.llm.piece_lattice import PieceLattice
from tripleloom.llm.tables import select_texts

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Larger batches reuse more work across repeated words and prefixes.
_ENCODE_BATCH_BYTES = 4 * 1024 * 1024
# Batch sizes for steps with high memory usage per word or id.
_SEGMENT_BATCH_WORDS = 8192
_JOIN_BATCH_ITEMS = 64 * 1024
# Field numbers and model types of the SentencePiece file format.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2


class PieceModel:
    """A unigram or BPE model without user-defined symbols, whose pieces do not span words.

    Only the serialized model is sent to executors.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._type = _fields(_fields(serialized).get(_TRAINER_SPEC, b"")).get(
            _MODEL_TYPE, _UNIGRAM
        )
        model = self._processor = SentencePieceProcessor(model_proto=serialized)
        self._ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        multiword_pattern = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        if self._type not in (_UNIGRAM, _BPE) or any(
            map(multiword_pattern.search, self._ids)
        ):
            raise ValueError(
                "only unigram and BPE models that split at spaces are supported"
            )

    def __reduce__(self):
        return type(self), (self._serialized,)

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to `DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_indices, offsets = self._marked_words(texts)
        order = pc.sort_indices(words).to_numpy()
        index_batches = np.split(
            order, range(_SEGMENT_BATCH_WORDS, len(order), _SEGMENT_BATCH_WORDS)
        )
        ids_by_word = pa.concat_arrays(
            [self._encode_words(words.take(indices)) for indices in index_batches]
        )
        inverse_order, encoded = order.argsort(), []
        for start, end in pairwise(
            split_by_weight(np.diff(offsets), _JOIN_BATCH_ITEMS)
        ):
            batch_offsets = offsets[start : end + 1]
            ids, id_offsets = unpack_list_array(
                ids_by_word.take(
                    inverse_order[word_indices[batch_offsets[0] : batch_offsets[-1]]]
                )
            )
            encoded.append(
                build_list_array(ids, id_offsets[batch_offsets - batch_offsets[0]])
            )
        return pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        batch_bounds = split_by_weight(
            np.diff(unpack_list_array(id_lists)[1]), _JOIN_BATCH_ITEMS
        )
        texts = [
            self._decode_lists(id_lists[start:end])
            for start, end in pairwise(batch_bounds)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct words, each word's dictionary index, and per-text word offsets."""
        normalized = (self._processor.normalize(text.as_py()) for text in texts)
        data, offsets = unpack_binary_array(
            pa.array(map(str.encode, normalized), pa.binary())
        )
        boundaries = _word_boundaries(data, offsets)
        words = (
            build_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return (
            words.dictionary,
            words.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_list_array(id_lists)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._processor)))
        ids = pc.if_else(in_vocab.fill_null(False), ids, self._processor.unk_id())
        data, byte_offsets = unpack_binary_array(self._spellings.take(ids))
        # Normalization may add a dummy prefix, which must not be decoded as a space.
        dummy_prefix = self._processor.normalize("a").removesuffix("a")
        raw_texts = build_binary_array(data, byte_offsets[offsets]).to_pylist()
        texts = (
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in raw_texts
        )
        return pa.array([text.replace(SPACE_MARK, " ") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        segmented = list(self._lattice.segment(words.to_pylist()))
        piece_indices, pieces = factorize(
            pa.array(chain.from_iterable(segmented), pa.string())
        )
        piece_ids = pa.array(
            map(self._ids_of, pieces.to_pylist()), pa.list_(pa.int32())
        )
        ids, offsets = unpack_list_array(piece_ids.take(piece_indices))
        return build_list_array(
            ids, offsets[lengths_to_offsets(np.fromiter(map(len, segmented), np.int64))]
        )

    def _ids_of(self, piece: str) -> list[int]:
        """Return a piece's ids, using byte fallback for unknown characters if it is supported."""
        if piece in self._ids:
            return [self._ids[piece]]
        ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
        ]
        return ids if self._processor.is_byte(ids[0]) else [self._processor.unk_id()]

    @cached_property
    def _lattice(self) -> PieceLattice:
        scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        return PieceLattice(scores, is_bpe=self._type == _BPE)

    @cached_property
    def _spellings(self) -> pa.Array:
        def get_piece_bytes(piece_id: int) -> bytes:
            piece = self._processor.id_to_piece(piece_id)
            if piece in self._ids:
                return piece.encode()
            if self._processor.is_byte(piece_id):
                return bytes([int(piece[1:-1], 16)])
            return self._processor.decode([piece_id]).encode()

        return pa.array(map(get_piece_bytes, range(len(self._processor))), pa.binary())


def encode_documents(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` and ``n_tokens``. Null or empty text has no tokens.

    If ``verify`` is set, ``round_trip`` indicates whether decoding the ids reproduces the text. It
    is false when normalization alters the text, as every model does for a literal space marker.
    """

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, _ENCODE_BATCH_BYTES):
            ids = model.encode(chunk["text"])
            yield {
                "doc_id": chunk["doc_id"],
                "token_ids": ids,
                "n_tokens": ids.value_lengths(),
                "round_trip": verify and pc.equal(model.decode(ids), chunk["text"]),
            }

    schema = "doc_id long, token_ids array<int>, n_tokens long"
    if verify:
        schema += ", round_trip boolean"
    return map_batches(select_texts(docs), encode_batches, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its ``token_ids``.

    A null list is treated as empty. Null or out-of-vocabulary ids decode as the unknown piece.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "text": model.decode(batch["token_ids"])}

    id_lists = encoded.select("doc_id", "token_ids")
    return map_batches(id_lists, partial(map, decode_batch), "doc_id long, text string")


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each text or run of space markers, plus the final end offset."""
    first, second, third = SPACE_MARK.encode()
    marker_starts = np.flatnonzero(data == first)
    marker_starts = marker_starts[
        (data[marker_starts + 1] == second) & (data[marker_starts + 2] == third)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + 3] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from field number to the field's last value."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields
