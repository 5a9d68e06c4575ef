"""Evaluate triple patterns and graph patterns using filters and equi-joins."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    count,
    explode,
    least,
    lit,
    when,
)

from tripleloom.functions import terms
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.operators.joins import spread_join
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize, materialize_all


class Pattern(NamedTuple):
    """A triple pattern whose terms may be variables, written as ``?name``.

    Constant terms are full IRIs, blank nodes, or literals in N-Triples syntax.
    """

    s: str
    p: str
    o: str

    @classmethod
    def of(cls, s: str, p: str, o: str, vocabulary: Vocabulary = VOCABULARY) -> Pattern:
        """Create a pattern, expanding prefixed names such as ``rdf:type`` to full IRIs."""
        return cls(
            *[term if term[0] in '?_"' else vocabulary.iri(term) for term in (s, p, o)]
        )

    def variables(self) -> dict[str, Column]:
        """Map each variable name to the column expression it binds to in a matching triple."""
        columns = {}
        for term, value in zip(self, _term_values()):
            if term.startswith("?"):
                columns.setdefault(term[1:], value)
        return columns

    def condition(self) -> Column:
        """Build the match filter, comparing constants to plain columns for predicate pushdown."""
        filters = [
            col(name) == term
            for name, term in zip("sp", self)
            if not term.startswith("?")
        ]
        values = _term_values()
        if self.o.startswith('"'):
            filters += [col("o_kind") == "literal", values[2] == self.o]
        elif not self.o.startswith("?"):
            kind = "bnode" if self.o.startswith("_:") else "iri"
            filters += [col("o_kind") == kind, col("o") == self.o]
        elif self.o in (self.s, self.p):
            same_value = col("o") == values[self.index(self.o)]
            filters += [col("o_kind").isin("iri", "bnode"), same_value]
        if self.s.startswith("?") and self.s == self.p:
            filters.append(col("s") == col("p"))
        return reduce(operator.and_, filters, lit(True))


def find_matching_triples(
    triples: DataFrame, patterns: Mapping[str, Pattern]
) -> DataFrame:
    """Return the distinct matching triples for each ``pattern_name`` in a single scan."""
    conditions = {name: pattern.condition() for name, pattern in patterns.items()}
    names = array_compact(
        array(*[when(cond, name) for name, cond in conditions.items()])
    )
    return (
        triples.filter(reduce(operator.or_, conditions.values(), lit(False)))
        .select(*TRIPLE_COLUMNS)
        .distinct()
        .select(
            explode(names.cast("array<string>")).alias("pattern_name"), *TRIPLE_COLUMNS
        )
    )


def bindings(triples: DataFrame, pattern: Pattern) -> DataFrame:
    """Return a pattern's distinct variable bindings, with one column per variable."""
    columns = [value.alias(name) for name, value in pattern.variables().items()]
    if not columns:
        raise ValueError(f"{pattern} has no variable")
    return triples.filter(pattern.condition()).select(*columns).distinct()


def solutions(triples: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return the distinct variable bindings that satisfy all ``patterns``.

    The patterns must be connected by shared variables; cross joins raise ``ValueError``.
    """
    if not patterns:
        raise ValueError("a graph pattern needs at least one triple pattern")
    result, *pending = _push_down_filters(
        [bindings(triples, pattern) for pattern in patterns]
    )
    while pending:
        by_new_variables: dict[frozenset[str], list[DataFrame]] = {}
        for relation in pending:
            if _shared_columns(result, relation):
                new_variables = frozenset(relation.columns).difference(result.columns)
                by_new_variables.setdefault(new_variables, []).append(relation)
        if not by_new_variables:
            raise ValueError("the patterns are not connected by shared variables")
        to_join = by_new_variables.get(frozenset()) or max(
            by_new_variables.values(), key=len
        )
        pending = [relation for relation in pending if relation not in to_join]
        if frozenset() in by_new_variables:
            result = reduce(_semi_join, to_join, result)
        else:
            result = _extend_solutions(result, to_join)
    return result.select(
        *dict.fromkeys(var for pattern in patterns for var in pattern.variables())
    )


def join_optional_patterns(
    left: DataFrame, triples: DataFrame, patterns: Sequence[Pattern]
) -> DataFrame:
    """Left-join the solutions of ``patterns``, leaving new variables null in unmatched rows."""
    return _join_solutions(left, solutions(triples, patterns), "left")


def exclude_matches(
    left: DataFrame, triples: DataFrame, patterns: Sequence[Pattern]
) -> DataFrame:
    """Anti-join ``left`` with the solutions of ``patterns`` on their shared variables."""
    return _join_solutions(left, solutions(triples, patterns), "left_anti")


def _join_solutions(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    join_keys = _shared_columns(left, right)
    if not join_keys:
        raise ValueError("the patterns are not connected by shared variables")
    if how == "left_anti":
        right = right.select(*join_keys).distinct()
    columns = dict.fromkeys([*left.columns, *right.columns])
    return spread_join(left, right, join_keys, how).select(*columns)


def _term_values() -> tuple[Column, Column, Column]:
    """Return a triple's terms, serializing literals so they never equal IRIs with the same text."""
    is_literal = col("o_kind") == "literal"
    return (
        col("s"),
        col("p"),
        when(is_literal, terms.serialize_literal()).otherwise(col("o")),
    )


def _shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    return [name for name in right.columns if name in left.columns]


def _semi_join(rows: DataFrame, allowed: DataFrame) -> DataFrame:
    return spread_join(rows, allowed, allowed.columns, "left_semi")


def _push_down_filters(relations: Sequence[DataFrame]) -> list[DataFrame]:
    """Apply relations that only filter a wider one as semi-joins, before any join can fan out."""
    reduced: list[DataFrame] = []
    for relation in sorted(relations, key=lambda df: -len(df.columns)):
        supersets = [
            i
            for i, df in enumerate(reduced)
            if set(relation.columns) <= set(df.columns)
        ]
        for i in supersets:
            reduced[i] = _semi_join(reduced[i], relation)
        if not supersets:
            reduced.append(relation)
    return reduced


def _extend_solutions(partial: DataFrame, relations: Sequence[DataFrame]) -> DataFrame:
    """Extend partial solutions with the new variables constrained by all ``relations``.

    Multiple relations imply a cyclic pattern, where any fixed join order can produce intermediate
    results far larger than the output. Each partial solution is therefore joined to the relation
    with the fewest matching rows, and the others are applied as semi-joins (Ammar et al.,
    "Distributed Evaluation of Subgraph Queries Using Worst-case Optimal Low-Memory Dataflows",
    2018).
    """
    if len(relations) == 1:
        return spread_join(
            partial, relations[0], _shared_columns(partial, relations[0])
        )
    relations = materialize_all(*relations, label="bindings")
    counts = partial
    count_columns = [f"_offered_{i}" for i in range(len(relations))]
    for relation, name in zip(relations, count_columns):
        keys = _shared_columns(partial, relation)
        counts = spread_join(
            counts, relation.groupBy(*keys).agg(count("*").alias(name)), keys
        )
    min_index = array_position(array(*count_columns), least(*count_columns)) - 1
    assigned = materialize(
        counts.select(*partial.columns, min_index.alias("_choice")), "solutions"
    )

    branches = []
    for i, relation in enumerate(relations):
        branch_input = assigned.filter(col("_choice") == i).drop("_choice")
        candidates = spread_join(
            branch_input, relation, _shared_columns(partial, relation)
        )
        branches.append(
            reduce(_semi_join, relations[:i] + relations[i + 1 :], candidates)
        )
    return reduce(DataFrame.unionByName, branches)
