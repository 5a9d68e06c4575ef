"""Tests comparing triple and graph pattern matching with a brute-force search."""

from __future__ import annotations

import random

import pytest

from tests.support import assert_rows, table
from tripleloom.functions.terms import TRIPLE_SCHEMA
from tripleloom.graph.patterns import Pattern, find_matching_triples, solutions

QUERY_SHAPES = {
    "chain": ["?a p ?b", "?b q ?c", "?c p n0"],
    "triangle": ["?a p ?b", "?a q ?c", "?b q ?c"],
    "square": ["?a p ?b", "?b q ?c", "?c p ?d", "?d q ?a"],
    "loop and free predicate": ["?a ?verb ?a", "?a q ?b", "?b ?verb n0"],
}


def brute_force_match(
    triples: set[tuple], patterns: list[Pattern], bindings: dict
) -> list[tuple]:
    if not patterns:
        return [tuple(bindings.values())]
    matches = []
    for triple in triples:
        candidate_bindings = dict(bindings)
        bound_terms = [
            candidate_bindings.setdefault(term, value) if term.startswith("?") else term
            for term, value in zip(patterns[0], triple)
        ]
        if tuple(bound_terms) == triple:
            matches += brute_force_match(triples, patterns[1:], candidate_bindings)
    return matches


@pytest.mark.parametrize("shape", QUERY_SHAPES)
def test_solutions_match_brute_force(spark, shape):
    rng = random.Random(6)
    nodes = ["n0"] * 5 + [f"n{i}" for i in range(1, 11)]
    edges = [
        (rng.choice(nodes), rng.choice("pq"), rng.choice(nodes)) for _ in range(90)
    ]
    patterns = [Pattern(*text.split()) for text in QUERY_SHAPES[shape]]
    expected = brute_force_match(set(edges), patterns, {})
    assert expected
    triples_df = table(spark, TRIPLE_SCHEMA, [(*edge, "iri") for edge in edges])
    assert_rows(solutions(triples_df, patterns), expected)


def test_literal_does_not_match_iri_with_same_text(spark):
    iri_triple = ("n", "p", "n", "iri", None, None)
    literal_triple = ("n", "p", "n", "literal", None, "en")
    patterns = {
        "bound": Pattern("?s", "p", "n"),
        "repeated": Pattern("?s", "p", "?s"),
        "literal": Pattern("?s", "?p", '"n"@en'),
        "nothing": Pattern("?s", "?s", "?o"),
    }
    actual_df = find_matching_triples(
        table(spark, TRIPLE_SCHEMA, [iri_triple, literal_triple] * 2), patterns
    )
    assert_rows(
        actual_df,
        [
            ("bound", *iri_triple),
            ("repeated", *iri_triple),
            ("literal", *literal_triple),
        ],
    )


def test_disconnected_patterns_are_rejected(spark):
    with pytest.raises(ValueError, match="not connected"):
        solutions(
            table(spark, TRIPLE_SCHEMA, []),
            [Pattern("?a", "p", "?b"), Pattern("?c", "p", "?d")],
        )
