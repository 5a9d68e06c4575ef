"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np

from tests.support import assert_rows, collect_rows, table, write_tables
from tripleloom.learning import families, queries, sql, suggestions

MENTION_SCHEMA = "publication string, compound string"


def test_recommendations_beat_popularity_baseline_on_held_out_mentions(
    spark, data_dir, duck
):
    training, held_out = defaultdict(set), set()
    for publication, compound, in_training in duck.sql(
        sql.TRAINING_AND_LATER_MENTIONS
    ).fetchall():
        if in_training:
            training[publication].add(compound)
        else:
            held_out.add((publication, compound))
    popularity = Counter(
        compound for mentioned in training.values() for compound in mentioned
    )
    ranking = sorted(popularity, key=lambda compound: (-popularity[compound], compound))
    baseline = {
        (publication, compound)
        for publication, mentioned in training.items()
        for compound in islice(
            (candidate for candidate in ranking if candidate not in mentioned), 10
        )
    }

    actual = collect_rows(queries.suggest_mentions(spark, data_dir))
    recommended = {(publication, compound) for publication, _, compound, _ in actual}
    assert len(actual) == len(recommended) == 10 * len(training)
    assert not any(
        compound in training[publication] for publication, compound in recommended
    )
    scores = {(publication, rank): score for publication, rank, _, score in actual}
    assert all(
        scores[publication, rank] >= scores[publication, rank + 1]
        for publication in training
        for rank in range(1, 10)
    )
    assert len(recommended & held_out) > len(baseline & held_out)


def test_recommends_all_unmentioned_compounds_when_fewer_than_k_remain(spark):
    pairs = [("most", f"c{i:02}") for i in range(40) if i not in (7, 39)]
    pairs += [("all", f"c{i:02}") for i in range(40)]
    actual_df = suggestions.recommend_compounds(
        table(spark, MENTION_SCHEMA, pairs * 2), k=3
    )
    assert_rows(actual_df.drop("score"), [("most", 1, "c07"), ("most", 2, "c39")])


def test_popular_compounds_join_association_rules_without_shuffle(spark, monkeypatch):
    pairs = [(f"both{i}", compound) for i in range(3) for compound in "ab"] + [
        ("one", "a")
    ]
    pairs += [(f"other{i}", "cdef"[i % 4]) for i in range(16)]
    shuffled_dfs = []
    original_fn = suggestions._beyond_the_top

    def spy(*args):
        shuffled_dfs.append(original_fn(*args))
        return shuffled_dfs[-1]

    monkeypatch.setattr(suggestions, "_beyond_the_top", spy)
    actual_df = suggestions.recommend_compounds(
        table(spark, MENTION_SCHEMA, pairs), k=2
    ).filter("publication = 'one'")
    gain = (3 - 4 * 3 / 20) / (4 + suggestions.SHRINKAGE)
    assert_rows(actual_df, [("one", 1, "b", 3 / 20 + gain), ("one", 2, "c", 4 / 20)])
    assert shuffled_dfs[0].isEmpty()


def test_clustering_reduces_class_profile_squared_error(spark, data_dir, duck):
    profiles = {
        name: frozenset(classes)
        for name, classes in duck.sql(sql.CLASS_PROFILES).fetchall()
    }
    actual = collect_rows(queries.cluster_compounds(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (name, len(classes)) for name, classes in profiles.items()
    }
    assert len({(profiles[name], cluster_no) for name, _, cluster_no in actual}) == len(
        set(profiles.values())
    )

    def squared_error(members: list[frozenset]) -> float:
        counts = Counter(class_id for profile in members for class_id in profile)
        return sum(count - count**2 / len(members) for count in counts.values())

    clusters = defaultdict(list)
    for name, _, cluster_no in actual:
        clusters[cluster_no].append(profiles[name])
    assert clusters.keys() <= set(range(16))
    assert sum(map(squared_error, clusters.values())) <= 0.97 * squared_error(
        [*profiles.values()]
    )


def test_feature_vectors_have_one_dimension_per_class(spark):
    profiles_df = spark.range(300).selectExpr(
        "sequence(id * 900, id * 900 + 899) AS numbers"
    )
    vectors_df = families.add_class_vectors(
        profiles_df.selectExpr("CAST(numbers AS array<string>) classes")
    )
    assert {
        (row.features.size, row.features.numNonzeros()) for row in vectors_df.take(3)
    } == {(270_000, 900)}
