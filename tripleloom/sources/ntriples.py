"""N-Triples reader. Each line is one statement, so parsing needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    get,
    regexp_replace,
    split,
    struct,
    when,
)

from tripleloom.functions import terms
from tripleloom.functions.terms import (
    BLANK_NODE,
    OPTIONAL_WHITESPACE,
    IRI_TEXT,
    TRIPLE_COLUMNS,
)
from tripleloom.operators.columns import with_computed
from tripleloom.sources.text import ParseResult, number_lines, scan_lines
from tripleloom.workspace import materialize

_SUBJECT = rf"{OPTIONAL_WHITESPACE}(?<s><{IRI_TEXT}>|{BLANK_NODE})"
_PREDICATE = rf"{OPTIONAL_WHITESPACE}(?<p><{IRI_TEXT}>)"
_LITERAL = (
    rf'"(?<text>{terms.LITERAL_TEXT})"'
    rf"(?:\^\^<(?<datatype>{IRI_TEXT})>|@(?<language>{terms.LANGUAGE_TAG}))?"
)
_OBJECT = rf"{OPTIONAL_WHITESPACE}(?:(?<node><{IRI_TEXT}>|{BLANK_NODE})|{_LITERAL})"
_END = rf"{OPTIONAL_WHITESPACE}(?=\.{OPTIONAL_WHITESPACE}(?:#|\z))(?<dot>\.)"
_STATEMENT = _SUBJECT + _PREDICATE + _OBJECT + _END

# A single regex replacement rewrites a line into these space-separated fields. Only the last can
# contain spaces, and all are empty unless the line is a complete statement.
_LINE = rf"(?s)\A(?:{_STATEMENT})?.*"
_FIELDS = "${s} ${p} ${node} ${dot} ${datatype} ${language} ${text}"
# Fast path: nearly all lines already have that format, and matching is far cheaper than rewriting.
_PLAIN_LINE = rf"\A(?:<{terms.ASCII_IRI_CHARACTER}+> ){{3}}\.\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the triple columns and ``reason``, for batch or streaming input.

    Valid lines get a triple, malformed lines only a reason, and blank or comment lines neither.
    """
    line = col("line_text")
    normalized = when(line.rlike(_PLAIN_LINE), line).otherwise(
        regexp_replace(line, _LINE, _FIELDS)
    )
    s, p, node, dot, datatype, language, text = (get("_fields", i) for i in range(7))
    kind = (
        when(node.startswith("<"), "iri").when(node != "", "bnode").otherwise("literal")
    )
    triple = {
        "s": terms.strip_angle_brackets(s),
        "p": terms.strip_angle_brackets(p),
        "o": when(node != "", terms.strip_angle_brackets(node)).otherwise(
            terms.unescape(text)
        ),
        "o_kind": kind,
        "o_datatype": when(datatype != "", datatype),
        "o_lang": when(language != "", language),
    }
    return (
        with_computed(lines, "_fields", split(normalized, " ", 7))
        .withColumns({name: when(dot == ".", value) for name, value in triple.items()})
        .withColumn(
            "reason",
            when((dot == "") & ~terms.is_blank_or_comment(line), _error_reason(line)),
        )
        .drop("_fields")
    )


def parse_ntriples(lines: DataFrame) -> ParseResult:
    """Parse N-Triples from a DataFrame of ``file_path``, ``line_no`` and ``line_text``."""
    return ParseResult(
        _select_triples(lines),
        _build_error_report(lines.filter(_is_malformed(col("line_text")))),
    )


def read_ntriples(spark: SparkSession, paths: Sequence[str]) -> ParseResult:
    """Read N-Triples files and directories without materializing a copy of the input.

    Malformed lines are detected eagerly. Triples are read lazily on each use, and only the
    required columns are computed.
    """
    lines = scan_lines(spark, paths)
    line = col("line_text")
    row_id = col("row_id")
    malformed = when(_is_malformed(line), struct(row_id, line)).alias("broken")
    # Only the first and last valid lines of each split are needed to number the malformed lines.
    boundary_ids = array_distinct(array(F.min(row_id), F.max(row_id)))
    lines_to_number = (
        lines.groupBy("file_path", "split_start", malformed)
        .agg(boundary_ids.alias("ends"))
        .select(
            "file_path",
            "split_start",
            explode("ends").alias("row_id"),
            "broken.line_text",
        )
    )
    numbered_lines = number_lines(materialize(lines_to_number, "broken-lines"))
    return ParseResult(
        _select_triples(lines),
        _build_error_report(numbered_lines.filter(line.isNotNull())),
    )


def _select_triples(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines.select("file_path", "line_text"))
    return parsed.filter(col("o_kind").isNotNull()).select("file_path", *TRIPLE_COLUMNS)


def _is_malformed(line: Column) -> Column:
    return ~(
        line.rlike(_PLAIN_LINE)
        | line.rlike(rf"\A{_STATEMENT}")
        | terms.is_blank_or_comment(line)
    )


def _error_reason(line: Column) -> Column:
    return (
        when(~line.rlike(rf"\A{_SUBJECT}"), "missing or malformed subject")
        .when(
            ~line.rlike(rf"\A{_SUBJECT}{_PREDICATE}"), "missing or malformed predicate"
        )
        .when(
            ~line.rlike(rf"\A{_SUBJECT}{_PREDICATE}{_OBJECT}"),
            "missing or malformed object",
        )
        .otherwise("the object is not followed by a final dot")
    )


def _build_error_report(malformed_lines: DataFrame) -> DataFrame:
    return malformed_lines.select(
        "file_path",
        col("line_no").alias("first_line"),
        col("line_no").alias("last_line"),
        "line_text",
        _error_reason(col("line_text")).alias("reason"),
    )
