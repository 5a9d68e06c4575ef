"""Reader for the line-oriented Turtle subset used by database dumps.

Supports ``@prefix``, prefixed names, ``a``, and ``;`` and ``,`` lists. A statement ends at the next
line with a trailing dot. See `tripleloom.sources.full_turtle` for the full grammar.

No task has to hold an entire file or statement. Lines are shuffled once, into blocks:

1. Summarize each block in one row: its prefix declarations and token summaries of the two
   statements that may cross its boundaries.
2. Scan each file's summaries in order to build a context for every block: the prefixes in scope
   and token summaries of the parts of its boundary statements that lie in other blocks.
3. Parse each block independently using its context.

Parsing within a block is sequential. A single pass over an Arrow batch is faster than column
expressions, which need several regex matches or window functions per statement.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from tripleloom.functions import terms
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.sources.text import POSITION_COLUMNS, ParseResult, scan_lines
from tripleloom.sources.turtle_statements import (
    MalformedStatementError,
    summarize_tokens,
    count_clauses,
    parse_prefix_declaration,
    is_statement_end,
    parse_simple_triple,
    tokenize_statement,
    parse_triples,
)
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_LINES = 16_384

_BLOCK_FIELDS = {
    "block": pa.int64(),
    "split_start": pa.int64(),
    "file_path": pa.string(),
}
# In a summary, these hold the namespaces a block declares and its own fragments of its head and
# tail statements. In a context, they hold the namespaces in scope and the other blocks' fragments.
_BOUNDARY_FIELDS = {
    "namespaces": pa.map_(pa.string(), pa.string()),
    "head": pa.list_(pa.string()),
    "tail": pa.list_(pa.string()),
    "last_line": pa.int64(),
    "n_rows": pa.int64(),
}
_SUMMARY_SCHEMA = pa.schema(
    {**_BLOCK_FIELDS, **_BOUNDARY_FIELDS, "last_row_id": pa.int64()}
)
_CONTEXT_SCHEMA = pa.schema({**_BLOCK_FIELDS, **_BOUNDARY_FIELDS, "shift": pa.int64()})
_BROKEN = {
    "first_line": pa.int64(),
    "last_line": pa.int64(),
    "line_text": pa.string(),
    "reason": pa.string(),
}
_RESULT_SCHEMA = pa.schema(
    {**dict.fromkeys(("file_path", *TRIPLE_COLUMNS), pa.string()), **_BROKEN}
)


def read_turtle(
    spark: SparkSession,
    paths: Sequence[str],
    vocabulary: Vocabulary = VOCABULARY,
    in_parts: bool = False,
) -> ParseResult:
    """Read Turtle files and directories in a single scan. See `scan_lines` for ``in_parts``."""
    return _read(
        scan_lines(spark, paths, in_parts), vocabulary, BLOCK_LINES, count_lines=True
    )


def parse_turtle(
    lines: DataFrame,
    vocabulary: Vocabulary = VOCABULARY,
    block_lines: int = BLOCK_LINES,
) -> ParseResult:
    """Parse Turtle from a DataFrame with ``file_path``, ``line_no`` and ``line_text`` columns.

    A malformed statement produces no triples, and parsing resumes at the next statement.
    """
    positioned_df = lines.withColumns(
        {"split_start": lit(0).cast("bigint"), "row_id": col("line_no")}
    )
    return _read(positioned_df, vocabulary, block_lines, count_lines=False)


def _read(
    lines: DataFrame, vocabulary: Vocabulary, block_lines: int, count_lines: bool
) -> ParseResult:
    """Parse rows with the `scan_lines` schema. Row IDs are line numbers if ``count_lines`` is false."""
    type_iri = vocabulary.iri("rdf:type")
    line_text = col("line_text")
    grouped_blocks = lines.select(
        call_function("div", col("row_id"), lit(block_lines)).alias("block"),
        *POSITION_COLUMNS,
        when(~terms.is_blank_or_comment(line_text), line_text).alias("line_text"),
    ).groupBy(*_BLOCK_FIELDS)
    contexts_df = (
        grouped_blocks.applyInArrow(
            _summarize_block, from_arrow_schema(_SUMMARY_SCHEMA)
        )
        .groupBy("file_path")
        .applyInArrow(
            lambda summaries: _build_block_contexts(summaries, count_lines),
            from_arrow_schema(_CONTEXT_SCHEMA),
        )
    )
    parsed_df = grouped_blocks.cogroup(
        contexts_df.groupBy(*_BLOCK_FIELDS)
    ).applyInArrow(
        lambda block, context: _parse_block(block, context, type_iri),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    object_value = when(col("o_kind") == "literal", terms.unescape(col("o"))).otherwise(
        col("o")
    )
    materialized_df = materialize(parsed_df.withColumn("o", object_value), "turtle")
    is_malformed = col("reason").isNotNull()
    return ParseResult(
        materialized_df.where(~is_malformed).select("file_path", *TRIPLE_COLUMNS),
        materialized_df.where(is_malformed).select("file_path", *_BROKEN),
    )


def _split_statements(
    block: pa.Table,
) -> tuple[Sequence[int], list[str], list[tuple[int, int]]]:
    """Return the sorted row IDs, text and statement spans of a block's non-null lines."""
    sorted_rows = block.select(["row_id", "line_text"]).drop_null().sort_by("row_id")
    lines = sorted_rows["line_text"].to_numpy().tolist()
    end_offsets = [
        i
        for i, line in enumerate(lines, 1)
        if is_statement_end(line) or i == len(lines)
    ]
    return sorted_rows["row_id"].to_numpy(), lines, list(pairwise([0, *end_offsets]))


def _is_unterminated(tokens: list[str]) -> bool:
    return tokens[-1:] != ["."]


def _summarize_block(block: pa.Table) -> pa.Table:
    """Summarize a block's prefix declarations and boundary statements in one row.

    ``last_line`` is the row ID at which the block's head fragment ends.
    """
    row_ids, lines, statement_spans = _split_statements(block)
    summary = {name: block[name][0].as_py() for name in _BLOCK_FIELDS}
    summary.update(n_rows=block.num_rows, last_row_id=pc.max(block["row_id"]).as_py())
    summary.update(namespaces={}, head=[], tail=[])
    for start, stop in statement_spans:
        if start == 0:
            summary.update(
                head=summarize_tokens(tokenize_statement(lines[:stop])),
                last_line=row_ids[stop - 1],
            )
        elif stop == len(lines) and not is_statement_end(lines[-1]):
            summary["tail"] = summarize_tokens(tokenize_statement(lines[start:]))
        elif "@prefix" in lines[start]:
            summary["namespaces"] |= parse_prefix_declaration(
                tokenize_statement(lines[start:stop])
            )
    return pa.Table.from_pylist([summary], _SUMMARY_SCHEMA)


def _build_block_contexts(file_summaries: pa.Table, count_lines: bool) -> pa.Table:
    """Build the parsing context for each block of a file.

    ``last_line`` is the line on which the block's unterminated tail statement ends, and ``shift``
    is the offset that converts the block's row IDs to line numbers.
    """
    sorted_summaries = file_summaries.sort_by(
        [("split_start", "ascending"), ("block", "ascending")]
    )
    summaries = sorted_summaries.to_pylist()
    contexts = []
    namespaces, preceding_tokens, n_lines = {}, [], 0
    for summary in summaries:
        n_lines += summary["n_rows"]
        line_offset = n_lines - summary["last_row_id"] if count_lines else 0
        contexts.append(
            {
                **summary,
                "namespaces": namespaces,
                "head": preceding_tokens,
                "shift": line_offset,
            }
        )
        preceding_tokens = summarize_tokens(preceding_tokens + summary["head"])
        if not _is_unterminated(preceding_tokens):
            declared_prefixes = parse_prefix_declaration(preceding_tokens) | dict(
                summary["namespaces"]
            )
            namespaces = (
                namespaces | declared_prefixes if declared_prefixes else namespaces
            )
            preceding_tokens = summary["tail"]

    following_tokens, last_line = [], None
    for summary, context in zip(reversed(summaries), reversed(contexts)):
        context.update(tail=following_tokens, last_line=last_line)
        if following_tokens and _is_unterminated(summary["head"]):
            following_tokens = summarize_tokens(summary["head"] + following_tokens)
        elif summary["head"]:
            following_tokens = summary["head"]
            last_line = summary["last_line"] + context["shift"]
    return pa.Table.from_pylist(contexts, _CONTEXT_SCHEMA)


def _parse_block(block: pa.Table, block_context: pa.Table, type_iri: str) -> pa.Table:
    """Return the triples that end in a block and the malformed statements that start in it."""
    if block_context["n_rows"].to_pylist() != [block.num_rows]:
        raise RuntimeError("the input changed between outlining and parsing it")
    (context,) = block_context.to_pylist()
    row_ids, lines, statement_spans = _split_statements(block)
    line_numbers = row_ids + context["shift"]
    namespaces = dict(context["namespaces"])
    triples = []
    malformed_rows = []
    for start, stop in statement_spans:
        preceding_tokens = context["head"] if start == 0 else []
        if not preceding_tokens and (
            triple := parse_simple_triple(lines[start], namespaces, type_iri)
        ):
            triples.append(triple)
            continue
        local_tokens = tokenize_statement(lines[start:stop])
        following_tokens = context["tail"] if _is_unterminated(local_tokens) else []
        tokens = preceding_tokens + local_tokens + following_tokens
        if declared_prefixes := parse_prefix_declaration(tokens):
            namespaces |= declared_prefixes
            continue
        try:
            parsed_triples = parse_triples(tokens, namespaces, type_iri)
        except MalformedStatementError as error:
            if not preceding_tokens:
                last_line = (
                    context["last_line"] if following_tokens else line_numbers[stop - 1]
                )
                malformed_rows.append(
                    (line_numbers[start], last_line, lines[start], str(error))
                )
            continue
        if preceding_tokens or following_tokens:
            parsed_triples = parsed_triples[
                count_clauses(preceding_tokens) : count_clauses(
                    preceding_tokens + local_tokens
                )
            ]
        triples += parsed_triples

    def build_result_table(rows: list[tuple], column_names: Sequence[str]) -> pa.Table:
        columns = {
            field.name: pa.nulls(len(rows), field.type) for field in _RESULT_SCHEMA
        }
        columns["file_path"] = pa.repeat(context["file_path"], len(rows))
        return pa.table(columns | dict(zip(column_names, zip(*rows))), _RESULT_SCHEMA)

    return pa.concat_tables(
        [
            build_result_table(triples, TRIPLE_COLUMNS),
            build_result_table(malformed_rows, list(_BROKEN)),
        ]
    )
