"""Tests for quality rule statistics and for both quality models on held-out documents."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_key,
    documents,
    generate_random_text,
    add_edge_cases,
    split_words,
)
from tripleloom.llm import quality_classifier, quality_rules, queries
from tripleloom.llm.additive_model import AdditiveModel
from tripleloom.llm.isolation_forest import IsolationForest
from tripleloom.llm.tables import deterministic_sample


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def mixed() -> list[str]:
    """Generate synthetic prose, corrupting every eighth text with one of three symbol patterns."""
    rng = random.Random(4)
    texts = [generate_random_text(rng, rng.randint(60, 300)) for _ in range(600)]
    for doc_id in range(7, len(texts), 8):
        texts[doc_id] = texts[doc_id].replace(" ", rng.choice([" | ", "### ", "!!! "]))
    return texts


def test_statistics_and_base_rules_match_python_reference(spark):
    rng = random.Random(2)
    texts = [
        *ODD_TEXTS,
        "a b c a b c d",
        "x\n \n \nx\nx\r\n<y>&",
        generate_random_text(rng, 49),
        generate_random_text(rng, 50),
    ]
    texts += [f"{generate_random_text(rng, 50)} {'z ' * n}" for n in (50, 51)] + [
        generate_random_text(rng, 300_000, "abc")
    ]
    rows_by_id = index_by_key(
        quality_rules.evaluate_quality(
            documents(spark, texts), create_labels_df(spark, [])
        )
    )
    for doc_id, text in enumerate(texts):
        row, words = rows_by_id[doc_id], split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            pos + k
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        assert row.base_failed == (
            len(words) < 50 or 2 * len(repeated_positions) > len(words)
        )
        assert row.kept != row.base_failed


def test_rules_drop_unlabelled_low_quality_documents_and_keep_prose(spark, mixed):
    labels = [(doc_id, int(doc_id % 8 != 7)) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    docs = add_edge_cases(documents(spark, [*mixed, None]), "kept", "anomaly")
    filtered_df = quality_rules.drop_low_quality(docs, create_labels_df(spark, labels))
    assert filtered_df.columns == docs.columns
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert not [
        doc_id for doc_id in retained_ids if doc_id % 8 == 7 or doc_id == len(mixed)
    ]
    assert retained_ids.count(0) == 2 and len(retained_ids) >= 0.99 * 525


def test_rules_use_statistic_that_is_zero_for_all_high_quality_documents(spark):
    rng = random.Random(5)
    # The corrupted texts differ from the clean ones only in punctuation ("#" instead of ",").
    texts = [
        generate_random_text(rng, 200).replace(" ", "# " if doc_id % 9 == 0 else ", ")
        for doc_id in range(300)
    ]
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 9 > 0)) for doc_id in range(200)]
    )
    retained_by_id = index_by_key(
        quality_rules.drop_low_quality(documents(spark, texts), labels)
    )
    assert (
        sum(doc_id % 9 == 0 for doc_id in retained_by_id) <= 3
        and len(retained_by_id) > 250
    )


def test_isolation_forest_scores_increase_with_distance_from_training_data():
    features = np.random.default_rng(0).normal(size=(2000, 3))
    scores = IsolationForest.fit(features, 50, 256).scores(
        np.outer([0, 2, 5, 50], np.ones(3))
    )
    assert (np.diff(scores) > 0).all() and scores[0] < 0.5 < scores[1]


def test_additive_model_requires_pairwise_terms_to_learn_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], n_pairs) for n_pairs in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        np.mean(
            main_effects_model.probabilities(features[3000:]).round() == labels[3000:]
        )
        < 0.6
    )
    assert (
        np.mean(pairwise_model.probabilities(features[3000:]).round() == labels[3000:])
        > 0.95
    )


def test_classifier_scores_every_row(spark, mixed):
    docs = add_edge_cases(documents(spark, [*mixed, *ODD_TEXTS]), "features", "score")
    features = quality_classifier.extract_quality_features(docs)
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id % 8 != 7)) for doc_id in range(400)] + [(5, None)]
    )
    model = quality_classifier.fit_quality_model(features, labels, max_rows=350)
    scores = index_by_key(quality_classifier.score_quality(features, model))
    assert len(scores) == len(mixed) + len(ODD_TEXTS)
    assert all(0 <= row.score <= 1 for row in scores.values())
    assert all(
        (scores[doc_id].score >= 0.7) == (doc_id % 8 != 7) for doc_id in range(400, 600)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    first_sample, second_sample = (
        deterministic_sample(df.repartition(n), 70).collect() for n in (2, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 70


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = create_labels_df(spark, [])
    assert quality_rules.drop_low_quality(docs, labels).isEmpty()
    features = quality_classifier.extract_quality_features(docs)
    model = quality_classifier.fit_quality_model(features, labels)
    assert quality_classifier.score_quality(features, model).isEmpty()
    assert model.probabilities(np.ones((1, len(quality_classifier.FEATURES)))) == 0.5


def test_query_predictions_agree_with_labels(spark, data_dir, duck):
    labels = dict(duck.sql("SELECT doc_id, quality FROM labels").fetchall())
    verdicts = index_by_key(
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    )
    assert (
        np.mean(
            [
                verdicts[doc_id].kept == labels[doc_id]
                for doc_id in verdicts.keys() & labels
            ]
        )
        > 0.98
    )
    scores = index_by_key(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    held_out_ids = [doc_id for doc_id in labels if scores[doc_id].held_out]
    assert (
        np.mean([scores[doc_id].predicted == labels[doc_id] for doc_id in held_out_ids])
        > 0.95
    )
