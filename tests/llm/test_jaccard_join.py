"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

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
from tests.support import assert_matches_sql
from tripleloom.llm import jaccard_join, linking, queries, sql
from tripleloom.llm.linking import Similarity


def generate_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate clusters of varying similarity, a transitive chain, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    for n_words in (4, 9, 12, 20, 29, 44, 63, 95, 140, 400):
        original = generate_random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 2 + n_words // 30))
            for _ in range(12)
        ]
        texts += [
            original.rsplit(" ", n_dropped)[0]
            for n_dropped in range(0, n_words // 3, 1 + n_words // 30)
        ]
    chain_words = generate_random_text(rng, 160).split()
    texts += [" ".join(chain_words[pos : pos + 60]) for pos in range(0, 100, 3)]
    footer = generate_random_text(rng, 60)
    texts += [
        f"{generate_random_text(rng, rng.randint(1, 30))}\n{footer}" for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(5, 60))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def build_shingle_sets(texts, n):
    return {doc_id: corpus.shingle_set(text, n) for doc_id, text in enumerate(texts)}


@pytest.mark.parametrize("n, percent, strip_texts", [(3, 90, 512), (5, 80, 4)])
def test_components_match_brute_force(spark, monkeypatch, n, percent, strip_texts):
    monkeypatch.setattr(linking, "STRIP_TEXTS", strip_texts)
    texts = generate_near_duplicate_texts(seed=n)
    shingle_sets = build_shingle_sets(texts, n)
    expected = corpus.find_connected_components(
        shingle_sets, corpus.brute_force_similar_pairs(shingle_sets, percent)
    )
    components_df = jaccard_join.jaccard_components(
        documents(spark, texts), Similarity(n, percent / 100)
    )
    assert sorted(components_df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in shingle_sets
    ]


def test_pairs_of_distinct_texts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "STRIP_TEXTS", 16)
    texts = generate_near_duplicate_texts(seed=7)
    pairs_df, membership_df = jaccard_join.jaccard_pairs(
        documents(spark, texts), Similarity(2, 0.7)
    )
    canonical_ids = {
        doc_id: row.original for doc_id, row in index_by_key(membership_df).items()
    }
    shingle_sets = build_shingle_sets(texts, 2)
    assert canonical_ids == {
        doc_id: texts.index(texts[doc_id]) if shingle_sets[doc_id] else doc_id
        for doc_id in shingle_sets
    }
    expected = corpus.brute_force_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in set(canonical_ids.values())}, 70
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_keeps_one_row_per_component(spark):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 200_000)
    short_text = generate_random_text(rng, 14)
    # Document 3 has 8 of document 2's 10 shingles, so their similarity is exactly the threshold.
    texts = [
        long_text,
        apply_random_edits(rng, long_text, 50),
        short_text,
        short_text.rsplit(" ", 2)[0],
        None,
        None,
    ]
    docs = corpus.add_edge_cases(documents(spark, texts), "component_id", "n_shingles")
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "component_id").collect()) == [
        (doc_id, "own") for doc_id in (0, 2, 4, 5)
    ]


def test_empty_table(spark):
    assert jaccard_join.jaccard_components(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir, duck):
    result_df = queries.near_duplicate_components(spark, data_dir)
    assert assert_matches_sql(result_df, duck, sql.NEAR_DUPLICATE_COMPONENTS) > 0
