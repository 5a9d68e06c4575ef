"""Executor-side tokenizer and parser for individual line-oriented Turtle statements."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Mapping

from pyspark import cloudpickle

from tripleloom.functions.terms import (
    WHITESPACE_CHARACTERS,
    BLANK_NODE,
    OPTIONAL_WHITESPACE,
    IRI_TEXT,
    LANGUAGE_TAG,
    LITERAL_TEXT,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IRI = rf"<{IRI_TEXT}>|(?:[A-Za-z][\w-]*+)?:[\w-]*+"
_LITERAL = rf'"{LITERAL_TEXT}"(?:\^\^(?:{_IRI})|@{LANGUAGE_TAG})?'
_TOKEN = rf"{_IRI}|[,;]|{_LITERAL}|{BLANK_NODE}|(?:a|@prefix)(?![\w-])"
# Invalid input consumes the rest of the line and produces an empty token.
_NEXT_TOKEN = re.compile(
    rf"{OPTIONAL_WHITESPACE}(?:({_TOKEN})|.+)", re.ASCII | re.DOTALL
)
_NAME = r"([\w-]*+):([\w-]*+)"
_SIMPLE_STATEMENT = re.compile(
    rf"{_NAME}[ \t]++(?:{_NAME}|a)[ \t]++{_NAME}{OPTIONAL_WHITESPACE}\.{OPTIONAL_WHITESPACE}",
    re.ASCII,
)

# A statement's shape encodes each prefixed name as "n" and other tokens as their first character.
_TOKEN_KINDS = {**{char: char for char in '<_"@,;.'}, "": "?"}
_GRAMMAR = re.compile(r'[<n_][<na][<n_"](?:(?:,|;[<na])[<n_"])*+;?\.')
_PUNCTUATION = frozenset(",;.")
# A clause with this many tokens is always malformed.
_OVERLONG = 5


class MalformedStatementError(ValueError):
    """Raised when a statement cannot be parsed. The message gives the reason."""


def is_statement_end(line: str) -> bool:
    """Return whether the line terminates a statement."""
    return line.rstrip(WHITESPACE_CHARACTERS).endswith(".")


def tokenize_statement(lines: Iterable[str]) -> list[str]:
    """Tokenize a statement's lines. A dot is a token only at the end of a line."""
    tokens = []
    for line in lines:
        text = line.rstrip(WHITESPACE_CHARACTERS)
        tokens += _NEXT_TOKEN.findall(text.removesuffix("."))
        if text.endswith("."):
            tokens.append(".")
    return tokens


def parse_prefix_declaration(tokens: list[str]) -> dict[str, str]:
    """Return ``{prefix: namespace}`` for a prefix declaration, or an empty dict otherwise."""
    if (
        tokens[0] == "@prefix"
        and _token_shape(tokens) == "@n<."
        and tokens[1].endswith(":")
    ):
        return {tokens[1][:-1]: tokens[2][1:-1]}
    return {}


def parse_simple_triple(
    line: str, namespaces: Mapping[str, str], type_iri: str
) -> tuple | None:
    """Parse a line of three names with bound prefixes, or return None for any other line.

    This is a fast path for the most common statement form.
    """
    if match := _SIMPLE_STATEMENT.fullmatch(line):
        s_prefix, s, p_prefix, p, o_prefix, o = match.groups()
        try:
            predicate = type_iri if p is None else namespaces[p_prefix] + p
            return (
                namespaces[s_prefix] + s,
                predicate,
                namespaces[o_prefix] + o,
                "iri",
                None,
                None,
            )
        except KeyError:
            return None
    return None


def parse_triples(
    tokens: list[str], namespaces: Mapping[str, str], type_iri: str
) -> list[tuple]:
    """Return one triple per clause (see `count_clauses`), in order. Literals remain escaped."""
    shape = _token_shape(tokens)
    if not _GRAMMAR.fullmatch(shape):
        is_terminated = shape.endswith(".")
        raise MalformedStatementError(
            "malformed or misplaced term" if is_terminated else "missing final dot"
        )

    def resolve_iri(token: str) -> str:
        if token[0] in "<_":
            return token.strip("<>")
        prefix, _, local_name = token.partition(":")
        if prefix not in namespaces:
            raise MalformedStatementError(f"unbound prefix {prefix}:")
        return namespaces[prefix] + local_name

    subject, triples = resolve_iri(tokens[0]), []
    for end in range(3, len(tokens)):
        if shape[end] not in _PUNCTUATION or shape[end - 1] == ";":
            continue
        verb, object_token = tokens[end - 2 : end]
        if verb != ",":
            predicate = type_iri if verb == "a" else resolve_iri(verb)
        if object_token[0] == '"':
            text, _, suffix = object_token[1:].rpartition('"')
            datatype = resolve_iri(suffix[2:]) if suffix.startswith("^") else None
            language = suffix[1:] if suffix.startswith("@") else None
            triples.append((subject, predicate, text, "literal", datatype, language))
        else:
            object_kind = "bnode" if object_token[0] == "_" else "iri"
            triples.append(
                (subject, predicate, resolve_iri(object_token), object_kind, None, None)
            )
    return triples


def count_clauses(tokens: list[str]) -> int:
    """Count a fragment's punctuation tokens, an upper bound on the triples it completes."""
    return sum(token in _PUNCTUATION for token in tokens)


def summarize_tokens(tokens: list[str]) -> list[str]:
    """Reduce a statement fragment of any length to a short token summary.

    Keeps the fragment's leading and trailing clauses, its last predicate, and one clause per
    combination of shape and prefixes. The summary therefore has the same active subject and
    predicate as the fragment, and is malformed in the same cases.
    """
    clauses: list[list[str]] = [[]]
    for token in tokens:
        if token in _PUNCTUATION:
            clauses.append([token])
        elif len(clauses[-1]) < _OVERLONG:
            clauses[-1].append(token)
    last_index_by_signature = {
        _clause_signature(clause): i for i, clause in enumerate(clauses[:-2]) if i
    }
    retained_indices = {0, *last_index_by_signature.values(), *range(len(clauses))[-2:]}
    return [token for i in sorted(retained_indices) for token in clauses[i]]


def _token_shape(tokens: list[str]) -> str:
    return "".join(
        ["a" if token == "a" else _TOKEN_KINDS.get(token[:1], "n") for token in tokens]
    )


def _clause_signature(clause: list[str]) -> tuple[str, ...]:
    names = [token.rpartition('"')[2] for token in clause if not token.endswith(">")]
    return _token_shape(clause), *[
        name.partition(":")[0] for name in names if ":" in name
    ]
