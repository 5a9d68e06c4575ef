"""RDF term syntax: regex patterns, escaping, unescaping and serialization."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    transform,
    translate,
    unhex,
    when,
)

TRIPLE_COLUMNS = ("s", "p", "o", "o_kind", "o_datatype", "o_lang")
OBJECT_COLUMNS = TRIPLE_COLUMNS[2:]
TRIPLE_SCHEMA = ", ".join(f"{column} string" for column in TRIPLE_COLUMNS)

# Term patterns. Possessive quantifiers prevent backtracking and stack overflows on very long
# literals. The most common characters are listed individually so that Java uses a lookup table,
# which is twice as fast as range checks.
WHITESPACE_CHARACTERS = " \t\r"
OPTIONAL_WHITESPACE = r"[ \t\r]*+"
ASCII_IRI_CHARACTER = rf"[{ascii_letters}{digits}!#$%&'()*+,./:;=?@\[\]_~-]"
IRI_TEXT = rf"(?:{ASCII_IRI_CHARACTER}+|[^\x00-\x7E])++"
BLANK_NODE = r"_:[A-Za-z0-9_]++"
LANGUAGE_TAG = r"[A-Za-z]++(?:-[A-Za-z0-9]++)*+"
_FOUR_HEX_DIGITS = r"[0-9A-Fa-f]{4}"
_NO_SURROGATE = r"(?![Dd][89A-Fa-f])"
UNICODE_ESCAPE = (
    rf"\\(?:(?:u|U0000){_NO_SURROGATE}|U000[1-9A-Fa-f]|U0010){_FOUR_HEX_DIGITS}"
)
ESCAPE = rf"""\\[tbnrf"'\\]|{UNICODE_ESCAPE}"""
LITERAL_TEXT = rf'(?:[^"\\\n]+|{ESCAPE})*+'


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``, with ``.`` also matching line breaks."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_blank_or_comment(line: Column) -> Column:
    """Check whether a line of an RDF file is blank or contains only a comment."""
    return line.rlike(rf"\A{OPTIONAL_WHITESPACE}(?:#|\z)")


def is_blank_node(subject: Column) -> Column:
    """Check whether a subject is a blank node rather than an IRI."""
    return subject.startswith("_:")


def unescape(text: Column) -> Column:
    """Decode each escape sequence in a well-formed literal exactly once."""

    def decode_token(token: Column) -> Column:
        escape_char = substring(token, 2, 1)
        hex_digits = lpad(substring(token, 3, 8), 8, "0")
        # Prepend a byte order mark (BOM) so that an escaped U+FEFF is not consumed as the BOM.
        code_point = decode(unhex(concat(lit("0000FEFF"), hex_digits)), "UTF-32")
        return (
            when(~token.startswith("\\"), token)
            .when(escape_char.isin("u", "U"), code_point)
            .otherwise(translate(escape_char, "tbnrf", "\t\b\n\r\f"))
        )

    tokens = regexp_extract_all(text, lit(r"\\u.{4}|\\U.{8}|\\.|[^\\]++"), 0)
    decoded = array_join(transform(tokens, decode_token), "")
    return when(text.contains("\\"), decoded).otherwise(text)


def escape(text: Column) -> Column:
    """Escape backslashes, double quotes, newlines and carriage returns for a one-line literal."""
    for character, escaped in (
        ("\\", r"\\"),
        ('"', r"\""),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        text = replace(text, lit(character), lit(escaped))
    return text


def bracketed(iri: Column) -> Column:
    """Wrap an IRI in angle brackets."""
    return concat(lit("<"), iri, lit(">"))


def strip_angle_brackets(token: Column) -> Column:
    """Strip the angle brackets from an IRI, leaving blank nodes unchanged."""
    return when(token.startswith("<"), strip_delimiters(token)).otherwise(token)


def strip_delimiters(token: Column, width: int = 1) -> Column:
    """Strip ``width`` brackets or quotes from each end of a token.

    The delimiters are single bytes, so slicing by byte avoids counting the characters in between.
    """
    inner = substring(token.cast("binary"), width + 1, octet_length(token) - 2 * width)
    return inner.cast("string")


def serialize_subject(format_iri: Callable[[Column], Column] = bracketed) -> Column:
    """Serialize a triple's subject as an RDF term."""
    subject = col("s")
    return when(is_blank_node(subject), subject).otherwise(format_iri(subject))


def serialize_literal(format_iri: Callable[[Column], Column] = bracketed) -> Column:
    """Serialize a triple's object as a literal. A language tag takes precedence over a datatype."""
    suffix = coalesce(
        concat(lit("@"), "o_lang"),
        concat(lit("^^"), format_iri(col("o_datatype"))),
        lit(""),
    )
    return concat(lit('"'), escape(col("o")), lit('"'), suffix)


def serialize_object(format_iri: Callable[[Column], Column] = bracketed) -> Column:
    """Serialize a triple's object as an RDF term."""
    kind = col("o_kind")
    return (
        when(kind == "iri", format_iri(col("o")))
        .when(kind == "literal", serialize_literal(format_iri))
        .otherwise(col("o"))
    )


def serialization_error() -> Column:
    """Return the reason a triple cannot be serialized as RDF, or null if it is valid."""
    s, p, o, kind, datatype, language = map(col, TRIPLE_COLUMNS)
    valid_subject = when(is_blank_node(s), matches(s, BLANK_NODE)).otherwise(
        matches(s, IRI_TEXT)
    )
    is_literal = kind == "literal"
    return (
        when(s.isNull() | p.isNull() | o.isNull() | kind.isNull(), "missing term")
        .when(~kind.isin("iri", "bnode", "literal"), "unknown kind of object")
        .when(~valid_subject, "malformed subject")
        .when(~matches(p, IRI_TEXT), "malformed predicate")
        .when((kind == "iri") & ~matches(o, IRI_TEXT), "malformed object IRI")
        .when((kind == "bnode") & ~matches(o, BLANK_NODE), "malformed blank node")
        .when(is_literal & ~matches(language, LANGUAGE_TAG), "malformed language tag")
        .when(
            is_literal & language.isNull() & ~matches(datatype, IRI_TEXT),
            "malformed datatype",
        )
    )
