"""Tests that lattice tokenization matches SentencePiece and that decoding restores the text."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_key,
    documents,
    generate_random_text,
    add_edge_cases,
)
from tripleloom.llm import queries
from tripleloom.llm.piece_encoding import (
    DEFAULT_MODEL,
    PieceModel,
    decode_documents,
    encode_documents,
)
from tripleloom.llm.piece_lattice import PieceLattice

# Synthetic log probabilities. The letter "c" is out of vocabulary.
SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.0,
    "ba": -3.5,
    "aab": -5.25,
    "abab": -9.0,
    "bb": -5.5,
}
FRAGMENTS = [" ", "    ", "the", "ing", "▁", "=="]
spaced_text = st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(spaced_text.map("".join), min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    token_ids = model.encode(pa.array(texts))
    assert token_ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9)))
def test_unigram_segmentation_maximizes_score(words):
    scores = SCORES | {"c": -19.0}

    def compute_best_score(word: str) -> float:
        candidate_scores = [
            scores[piece] + compute_best_score(word[len(piece) :])
            for piece in scores
            if word.startswith(piece)
        ]
        return max(candidate_scores, default=0)

    for word, pieces in zip(
        sorted(words), PieceLattice(SCORES, False).segment(sorted(words))
    ):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == compute_best_score(word)


def test_document_encoding_round_trips(spark, model, library):
    rng = random.Random(10)
    texts = [
        *ODD_TEXTS,
        "<s> <0x41>",
        generate_random_text(rng, 20_000).replace(" ", ""),
        "a▁b",
    ]
    encoded_df = encode_documents(
        add_edge_cases(documents(spark, texts), "token_ids"), model, verify=True
    )
    assert encoded_df.count() == len(texts) + 1
    encoded_by_id = index_by_key(encoded_df)
    decoded_by_id = index_by_key(decode_documents(encoded_df, model))
    for doc_id, text in enumerate(text or "" for text in texts):
        token_ids = library.encode(text)
        assert encoded_by_id[doc_id] == (
            doc_id,
            token_ids,
            len(token_ids),
            "▁" not in text,
        )
        assert decoded_by_id[doc_id].text == text.replace("▁", " ")


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    rows = [
        (0, None),
        (1, [1, *library.encode("hi"), 2]),
        (2, [None, -1, 10**6]),
        (3, [200]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    decoded_df = decode_documents(encoded_df, model)
    assert dict(decoded_df.collect()) == {
        0: "",
        1: "hi",
        2: library.decode([0] * 3),
        3: "�",
    }


def test_empty_table(spark, model):
    assert decode_documents(
        encode_documents(documents(spark, []), model), model
    ).isEmpty()


def test_query_matches_sentencepiece(spark, data_dir, duck, library):
    encoded_df = queries.encoded_documents(spark, data_dir).filter("round_trip")
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == {
        doc_id: library.encode(text)
        for doc_id, text in duck.sql("SELECT doc_id, text FROM documents").fetchall()
    }
