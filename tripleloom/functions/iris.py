"""Relative IRI resolution, as defined in RFC 3986, section 5.2."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

from tripleloom.operators.columns import evaluate_once

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
# Captures scheme, authority, path, query and fragment, each with its delimiter.
_PARTS = rf"(?s)\A({_SCHEME})?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?(.*)"


def is_absolute(iri: Column) -> Column:
    """Return whether ``iri`` starts with a scheme."""
    return iri.rlike(rf"\A{_SCHEME}")


def resolve(iri: Column, base: Column) -> Column:
    """Resolve ``iri`` against the absolute IRI ``base``. An absolute ``iri`` is left unchanged."""

    def resolve_pair(pair: Column) -> Column:
        return when(is_absolute(pair[0]), pair[0]).otherwise(
            _resolve_relative(pair[0], pair[1])
        )

    return evaluate_once(array(iri, base), resolve_pair)


def _resolve_relative(iri: Column, base: Column) -> Column:
    scheme, base_authority, base_path, base_query, _ = _split_iri(base)
    _, authority, path, query, fragment = _split_iri(iri)
    base_dir = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, r"\A.*/", 0)
    )
    is_absolute_path = (authority != "") | path.startswith("/")
    target_path = _remove_dot_segments(
        when(is_absolute_path, path).otherwise(concat(base_dir, path))
    )
    same_document_query = when(query != "", query).otherwise(base_query)
    same_document_iri = concat(
        scheme, base_authority, base_path, same_document_query, fragment
    )
    target_authority = when(authority != "", authority).otherwise(base_authority)
    target_iri = concat(scheme, target_authority, target_path, query, fragment)
    return when((authority == "") & (path == ""), same_document_iri).otherwise(
        target_iri
    )


def _split_iri(iri: Column) -> list[Column]:
    return [regexp_extract(iri, _PARTS, group) for group in range(1, 6)]


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("./", "."), acc)
            .when(
                segment.isin("../", ".."), regexp_replace(acc, r"(?!\A/)[^/]*+/\z", "")
            )
            .otherwise(concat(acc, segment))
        )

    return aggregate(
        regexp_extract_all(path, lit("[^/]*+/|[^/]++"), 0), lit(""), apply_segment
    )
