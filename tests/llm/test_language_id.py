"""Tests for language identification on held-out text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    index_by_key,
    documents,
    generate_random_text,
    add_edge_cases,
)
from tripleloom.llm import queries
from tripleloom.llm.language_id import (
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)

# Alphabets for ten synthetic languages, enough for the language bitmask to exceed one byte.
ALPHABETS_BY_LANGUAGE = {
    f"l{n}": "abcdefghijklmnopqrstuvwxyzéñ語本"[2 * n : 2 * n + 12] for n in range(10)
}


@pytest.fixture(scope="module")
def filters(spark) -> LanguageFilters:
    rng = random.Random(0)
    rows = [
        (lang, generate_random_text(rng, 400, ALPHABETS_BY_LANGUAGE[lang]))
        for lang in ALPHABETS_BY_LANGUAGE
        for _ in range(20)
    ]
    rows += [
        ("l0", generate_random_text(rng, 400, ALPHABETS_BY_LANGUAGE["l9"])),
        (None, "abc"),
        ("xx", None),
        ("yy", "123"),
    ]
    return fit_language_filters(spark.createDataFrame(rows, "lang string, text string"))


def test_identifies_language_of_unseen_texts(spark, filters):
    rng = random.Random(1)
    langs = [*ALPHABETS_BY_LANGUAGE] * 5
    texts = [
        generate_random_text(rng, 30, ALPHABETS_BY_LANGUAGE[lang]).upper()
        for lang in langs
    ]
    texts += [
        f"{generate_random_text(rng, 200_000, ALPHABETS_BY_LANGUAGE['l1'])} {generate_random_text(rng, 260_000, ALPHABETS_BY_LANGUAGE['l8'])}"
    ]
    predictions = index_by_key(
        identify_languages(
            add_edge_cases(documents(spark, texts), "lang", "score"), filters
        )
    )
    assert [predictions[doc_id].lang_pred for doc_id in sorted(predictions)] == [
        *langs,
        "l8",
    ]
    assert all(0.3 < row.score <= 1 for row in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, filters):
    texts = [None, "", "12 + 3 = ²½ 🙂", "Ж", "a"]
    predictions = index_by_key(
        identify_languages(documents(spark, texts, partitions=1), filters)
    )
    assert [predictions[doc_id][1:] for doc_id in range(3)] == [("und", 0)] * 3
    assert (
        predictions[3][1:] == (filters.languages[0], 0)
        and predictions[4].lang_pred == "l0"
    )


def test_saturated_filter_false_positives_do_not_change_prediction(spark, filters):
    cells = filters.cells.copy()
    cells[0] |= np.random.default_rng(0).random(cells.shape[1]) < 0.97
    lang = "l9" if filters.languages[0] < "l5" else "l0"
    docs = documents(
        spark,
        [generate_random_text(random.Random(2), 400, ALPHABETS_BY_LANGUAGE[lang])],
    )
    assert (
        identify_languages(docs, LanguageFilters(filters.languages, cells)).first()[1]
        == lang
    )


def test_empty_tables(spark, filters):
    assert identify_languages(documents(spark, []), filters).isEmpty()
    empty_filters = fit_language_filters(
        spark.createDataFrame([], "lang string, text string")
    )
    assert identify_languages(documents(spark, ["abc"]), empty_filters).collect() == [
        (0, "und", 0)
    ]


def test_query_is_accurate_on_held_out_documents(spark, data_dir, duck):
    langs = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out_rows = (
        queries.document_languages(spark, data_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in held_out_rows]) > 0.97
