"""Tests for LSH paragraph deduplication and removal of duplicate passages within paragraphs."""

from __future__ import annotations

import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_key,
    documents,
    apply_random_edits,
    generate_random_text,
)
from tripleloom.llm import queries
from tripleloom.llm.linking import Similarity
from tripleloom.llm.paragraph_dedup import ParagraphRules, remove_repeated_paragraphs


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_lsh_banding_meets_target_recall(threshold):
    n_bands, rows_per_band = ParagraphRules(Similarity(threshold=threshold)).banding()
    assert (
        1 - (1 - threshold**rows_per_band) ** n_bands >= 0.999
        and n_bands * rows_per_band <= 32
    )


def test_removed_paragraphs_match_brute_force(spark):
    rng = random.Random(6)
    base_paragraphs = [
        generate_random_text(rng, rng.choice([12, 20, 60, 90, 200])) for _ in range(40)
    ]
    doc_lines = [
        [
            apply_random_edits(rng, line, rng.randint(0, 3))
            for line in rng.choices(base_paragraphs, k=4)
        ]
        for _ in range(70)
    ]
    shingle_sets = {
        (doc_id, line_idx): corpus.shingle_set(line, 5)
        for doc_id, lines in enumerate(doc_lines)
        for line_idx, line in enumerate(lines)
        if len(line.split()) >= 20
    }
    canonical_keys = corpus.find_connected_components(
        shingle_sets, corpus.brute_force_similar_pairs(shingle_sets, 80)
    )
    duplicate_keys = {
        key
        for key, canonical_key in canonical_keys.items()
        if canonical_key[0] < key[0]
    }
    docs = documents(
        spark, ["".join(f"{line}\n" for line in lines) for lines in doc_lines]
    )
    cleaned_df = remove_repeated_paragraphs(docs, ParagraphRules(passage_words=10_000))
    assert 50 < len(duplicate_keys) < len(shingle_sets) - 50
    assert dict(cleaned_df.collect()) == {
        doc_id: "".join(
            f"{line}\n"
            for line_idx, line in enumerate(lines)
            if (doc_id, line_idx) not in duplicate_keys
        )
        for doc_id, lines in enumerate(doc_lines)
    }


def test_removes_passages_within_paragraphs_and_preserves_other_text(spark):
    rng = random.Random(8)
    passages = [generate_random_text(rng, 50) for _ in range(30)]
    repeated_line = generate_random_text(rng, 60)
    contexts = [
        (
            generate_random_text(rng, rng.randint(0, 80)),
            generate_random_text(rng, rng.randint(9, 80)),
        )
        for _ in range(60)
    ]
    texts = [
        f"{prefix} {passages[doc_id % 30]} {suffix}"
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    texts += [
        *ODD_TEXTS,
        generate_random_text(rng, 250_000),
        f"{repeated_line}\n{repeated_line}",
    ]
    docs = corpus.add_edge_cases(documents(spark, texts), "spans", "id")
    cleaned_df = remove_repeated_paragraphs(docs)
    assert cleaned_df.columns == docs.columns
    rows_by_id = index_by_key(cleaned_df)
    assert [
        doc_id for doc_id, text in enumerate(texts) if rows_by_id[doc_id].text != text
    ] == list(range(30, 60))
    for doc_id in range(30, 60):
        assert rows_by_id[doc_id].text == "  ".join(contexts[doc_id])


def test_removes_entire_passages_regardless_of_case_whitespace_and_context(spark):
    rng = random.Random(12)
    passages = [
        generate_random_text(rng, n_words, "abcdefghik")
        for n_words in (50, 51, 77, 140)
    ]
    texts = [
        passages[0],
        *(
            f"{generate_random_text(rng, 30)}: {passage} end."
            for passage in passages[1:]
        ),
    ]
    expected = texts.copy()
    for i in range(80):
        words = [
            rng.choice([word, word.upper()]) for word in rng.choice(passages).split()
        ]
        separators = rng.choices([" ", "\t ", "\r\n"], k=len(words))
        duplicate = "".join(
            separator + word for separator, word in zip(separators, words)
        ).lstrip()
        prefix = rng.choice(
            ["", f"{generate_random_text(rng, rng.randint(0, 40))} é{i} "]
        )
        suffix = rng.choice(
            ["", f" {i}é {generate_random_text(rng, rng.randint(0, 40))}"]
        )
        texts.append(prefix + duplicate + suffix)
        expected.append(prefix + suffix)
    rows_by_id = index_by_key(
        remove_repeated_paragraphs(
            corpus.add_edge_cases(documents(spark, texts), "point")
        )
    )
    assert [rows_by_id[doc_id].text for doc_id in range(len(texts))] == expected


def test_empty_table(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).isEmpty()


def test_query_removes_spans_from_duplicate_documents(spark, data_dir, duck):
    rows_by_id = index_by_key(queries.deduplicated_paragraphs(spark, data_dir))
    seen = set()
    for doc_id, text in duck.sql(
        "SELECT doc_id, text FROM documents ORDER BY 1"
    ).fetchall():
        assert rows_by_id[doc_id].n_removed == len(text.encode()) - len(
            rows_by_id[doc_id].text.encode()
        )
        assert rows_by_id[doc_id].n_spans or text not in seen or len(text.split()) < 50
        seen.add(text)
