"""Tests that decontamination finds every benchmark n-gram match, with no false positives."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_key,
    documents,
    lower,
    generate_random_text,
    add_edge_cases,
)
from tests.support import assert_matches_sql
from tripleloom.llm import decontamination, queries, sql

QUESTION = "Which of the nine bridges did the old ferry pass before dawn?"


def create_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def search(text, items):
    """Return the word count, matched word positions and item IDs by brute-force n-gram search."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for ngram in [
            item_words[pos : pos + 10]
            for pos in range(max(len(item_words) - 9, bool(item_words)))
        ]:
            for pos in range(len(words)):
                if words[pos] == ngram[0] and words[pos : pos + len(ngram)] == ngram:
                    hit_positions.update(range(pos, pos + len(ngram)))
                    item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0])
def test_hits_match_brute_force_search(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    long_item = generate_random_text(rng, 40)
    items = [
        (2, QUESTION),
        (2, QUESTION),
        (10, QUESTION),
        (3, long_item),
        (4, "two, WORDS"),
    ]
    items += [(5, None), (6, "?!"), (None, "ab ab ab"), (7, "é"), (8, "ferry pass")]
    texts = [
        *ODD_TEXTS,
        QUESTION.upper().replace(" ", "_\n"),
        " ".join(QUESTION.split()[:9]),
        f"{QUESTION} {QUESTION} so {QUESTION}",
        f"{generate_random_text(rng, 20_000)} {long_item[30:200]} {generate_random_text(rng, 5)}",
    ]
    rows_by_id = index_by_key(
        decontamination.detect_contamination(
            documents(spark, texts), create_items_df(spark, items)
        )
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == search(text, items)
        assert row.n_hit == len(hit_positions)


def test_removes_contaminated_spans_or_documents(spark):
    texts = ["Left  alone.", f"-- Quiz: {QUESTION.upper()}\nNobody Knew.", None]
    docs = add_edge_cases(documents(spark, texts), "spans", "words")
    items = create_items_df(spark, [(1, QUESTION)])
    cleaned_df = decontamination.remove_contaminated_spans(docs, items)
    filtered_df = decontamination.drop_contaminated(docs, items)
    assert cleaned_df.columns == filtered_df.columns == docs.columns
    assert sorted(cleaned_df.select("doc_id", "text", "spans").collect()) == [
        (0, "Left  alone.", "own"),
        (0, "Left  alone.", "own"),
        (1, "-- Quiz: Nobody Knew.", "own"),
        (2, None, "own"),
    ]
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 0, 2]


def test_empty_tables(spark):
    docs = documents(spark, [QUESTION])
    items = create_items_df(spark, [(1, QUESTION)])
    assert decontamination.detect_contamination(docs.limit(0), items).isEmpty()
    assert decontamination.detect_contamination(docs, items.limit(0)).collect() == [
        (0, 12, [], 0, [])
    ]


def test_query_matches_reference_sql(spark, data_dir, duck):
    result_df = queries.benchmark_contamination(spark, data_dir)
    assert assert_matches_sql(result_df, duck, sql.BENCHMARK_CONTAMINATION) > 0
    assert not result_df.filter("contaminated").isEmpty()
