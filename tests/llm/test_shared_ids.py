"""Tests that rows with the same ``doc_id`` are treated as one document, using the longest text."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import generate_random_text
from tripleloom.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
)
from tripleloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tripleloom.llm.paragraph_dedup import remove_repeated_paragraphs
from tripleloom.llm.suffix_dedup import remove_repeated_spans
from tripleloom.llm.tables import deduplicate_by_doc_id

COPIED, OWN, OTHER = (
    generate_random_text(random.Random(seed), n) for seed, n in enumerate((60, 90, 120))
)


@pytest.fixture
def docs(spark):
    """Create rows where document 0's text recurs in a shorter text of 1 and the longest of 2."""
    rows = [
        (0, COPIED),
        (1, COPIED),
        (1, OWN),
        (1, None),
        (2, "é"),
        (2, f"{OTHER} {COPIED}"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS count"
    )


def test_keeps_longest_text_and_breaks_ties_lexicographically(spark):
    expected_rows = [("b", 1, "ab"), ("d", 2, None), ("e", 3, "")]
    dropped_rows = [
        ("a", 1, "z"),
        ("c", 1, "aa"),
        ("d", 2, None),
        ("f", 3, None),
        ("g", None, "x"),
    ]
    df = spark.createDataFrame(
        [*dropped_rows, *expected_rows], "row string, doc_id int, text string"
    )
    deduplicated_df = deduplicate_by_doc_id(df)
    assert (deduplicated_df.dtypes, sorted(deduplicated_df.collect())) == (
        df.dtypes,
        expected_rows,
    )


def test_plan_has_no_shuffle_when_ids_are_unique(spark, capsys):
    deduplicate_by_doc_id(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and "Exchange" not in plan and "Union" not in plan


@pytest.mark.parametrize("remove", [remove_repeated_spans, remove_repeated_paragraphs])
def test_duplicate_span_removal_uses_longest_text_per_id(docs, remove):
    expected = [(0, COPIED, 1)] + [(1, OWN, 1)] * 3 + [(2, f"{OTHER} ", 1)] * 2
    assert sorted(remove(docs).collect()) == expected


def test_decontamination_uses_longest_text_per_id(spark, docs):
    items = spark.createDataFrame([("quiz", COPIED)], "item_id string, text string")
    hits_df = detect_contamination(docs, items).select("doc_id", "n_words", "n_hit")
    assert sorted(hits_df.collect()) == [(0, 60, 60), (1, 90, 0), (2, 180, 60)]
    expected = [(0, "", 1)] + [(1, OWN, 1)] * 3 + [(2, f"{OTHER} ", 1)] * 2
    assert sorted(remove_contaminated_spans(docs, items).collect()) == expected


def test_jaccard_join_uses_longest_text_per_id(docs):
    assert sorted(jaccard_components(docs).collect()) == [
        (0, 56, 0),
        (1, 86, 1),
        (2, 176, 2),
    ]
    expected = [(0, COPIED, 1), (1, OWN, 1), (2, f"{OTHER} {COPIED}", 1)]
    assert sorted(drop_near_duplicates(docs).collect()) == expected
