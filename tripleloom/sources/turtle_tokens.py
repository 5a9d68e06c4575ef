"""Tokenizer for the full Turtle grammar.

A literal with its language tag or datatype is a single token, as is a directive without ``@``. One
regex extracts the tokens of each line. Only files with tokens split across lines need a second
pass to merge the parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lead,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    substring,
    upper,
    when,
)

from tripleloom.functions import terms
from tripleloom.operators.ordered import with_bounded_window
from tripleloom.workspace import materialize_lookup_table, materialize

# The base IRI is stored as a prefix, under a name that cannot collide with a valid one.
BASE = "^base:"
LONG_QUOTES = ('"""', "'''")


def _long_string_pattern(escape_pattern: str) -> str:
    alternatives = (
        rf"{q * 3}(?:[^{q}\\]++|{escape_pattern}|{q}(?!{q * 2}))*+{q * 3}"
        for q in "\"'"
    )
    return "|".join(alternatives)


# The terminals of the Turtle grammar.
_SPACE = r"[ \t\r\n]"
_LETTER = (
    r"A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C\u200D"
    r"\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\x{10000}-\x{EFFFF}"
)
_NAME_CHARACTER = rf"[{_LETTER}_0-9\u00B7\u0300-\u036F\u203F\u2040-]"
_NAME_REST = rf"(?:\.*+{_NAME_CHARACTER}++)*+"
_LOCAL_ESCAPE = r"%[0-9A-Fa-f]{2}|\\[_~.!$&'()*+,;=/?#@%-]"
_LOCAL_NAME = rf"(?:[{_LETTER}_0-9:]|{_LOCAL_ESCAPE})(?:\.*+(?:{_NAME_CHARACTER}++|:|{_LOCAL_ESCAPE}))*+"
_PREFIX = rf"(?:[{_LETTER}]{_NAME_REST})?:"
_IRI_REF = rf"<(?:{terms.IRI_TEXT}|{terms.UNICODE_ESCAPE})*+>"
_IRI = rf"{_IRI_REF}|{_PREFIX}(?:{_LOCAL_NAME})?"
_SHORT_STRINGS = [
    rf"{q}(?!{q * 2})(?:[^{q}\\\r\n]++|{terms.ESCAPE})*+{q}" for q in "\"'"
]
STRING = "|".join([_long_string_pattern(terms.ESCAPE), *_SHORT_STRINGS])
_TAG = f"@{terms.LANGUAGE_TAG}"
_TOKEN = "|".join(
    [
        _IRI,
        rf"(?:{STRING})(?:{_SPACE}*+(?:{_TAG}|\^\^{_SPACE}*+(?:{_IRI})))?",
        rf"_:[{_LETTER}_0-9]{_NAME_REST}",
        r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++|\d*+\.\d++|\d++)",
        rf"[,;.\[\]()]|a|true|false|{_TAG}|\^\^",
        rf"(?:(?i:PREFIX){_SPACE}++{_PREFIX}|(?i:BASE)){_SPACE}*+{_IRI_REF}",
        "(?i:PREFIX|BASE)",
        r"#[^\r\n]*+",
    ]
)
# Invalid input. A malformed string or IRI extends to its closing delimiter or the end of the line.
_MALFORMED_STRINGS = [rf"{q}(?:[^{q}\\\n]++|\\[^\n]?)*+{q}?" for q in "\"'"]
_MALFORMED_TOKEN = "|".join([*_MALFORMED_STRINGS, r"<[^>\n]*+>?", "[A-Za-z]++", "."])
_OPENS_LONG = "|".join(LONG_QUOTES)
_CLOSED_LONG = _long_string_pattern(r"\\.")

# Invalid input produces an empty token. An unclosed long string consumes the remaining text.
_NEXT_TOKEN = rf"(?s){_SPACE}*+(?:({_TOKEN})|{_CLOSED_LONG}|(?:{_OPENS_LONG}).*+|{_MALFORMED_TOKEN})"
STARTS_WITH_LONG_STRING = rf"(?s)\A(?:{_CLOSED_LONG})"
# Skips complete tokens and captures the opening quotes of an unclosed long string.
UNCLOSED_LONG_STRING = rf"(?s)\A(?:{_CLOSED_LONG}|(?!{_OPENS_LONG})(?:{_TOKEN}|{_MALFORMED_TOKEN}))*+({_OPENS_LONG})?"

# The `_token_shape` sequences that can result from splitting a token across lines.
_TWO_PART_SHAPES = ("st", "B<")
_THREE_PART_SHAPES = ("s^:", "s^<", "s^i", "P:<")
_PARTIAL_TOKEN = rf"{_TAG}|\^\^|(?i:PREFIX|BASE)"
_DIRECTIVE_KEYWORDS = ("@prefix", "@base")
_PUNCTUATION = ",;.[]()"
NUMBER_START_CHARS = "0123456789.+-"


def tokenize(lines_df: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Return one row per ``token``, with its ``position`` and ``kind``.

    Multiline long strings must already be merged. The kind of a punctuation token is the token
    itself. Other kinds are ``i`` (IRI), ``b`` (blank node), ``l`` (literal) and ``?`` (invalid).
    Directives are normalized to ``@prefix name: <IRI> .``; ``dotless`` flags those that had no dot.
    """
    raw_token, token = col("found"), col("token")
    directive_pattern = r"(?s)\A(?i:PREFIX\s++([^\s<]++)|BASE)\s*+(<.*)"
    prefix = coalesce(
        nullif(regexp_extract(raw_token, directive_pattern, 1), lit("")), lit(BASE)
    )
    normalized_tokens = (
        when(raw_token == "@base", lit(["@prefix", BASE]))
        .when(
            col("dotless"),
            array(
                lit("@prefix"),
                prefix,
                regexp_extract(raw_token, directive_pattern, 2),
                lit("."),
            ),
        )
        .otherwise(array(raw_token))
    )
    kind = (
        when(token.isin(*",;.[]()a", "@prefix"), substring(token, 1, 1))
        .when((token == "") | _is_partial_token(token), "?")
        .when(terms.is_blank_node(token), "b")
        .when(
            starts_with_any(token, f"\"'{NUMBER_START_CHARS}")
            | token.isin("true", "false"),
            "l",
        )
        .otherwise("i")
    )
    position = col("match_no").cast("bigint") * 4 + col("part_no")
    return (
        _extract_matches(lines_df, n_blocks)
        .withColumn(
            "dotless", raw_token.endswith(">") & raw_token.rlike(directive_pattern)
        )
        .select("*", posexplode(normalized_tokens).alias("part_no", "token"))
        .withColumns({"position": position, "kind": kind})
        .select("file_path", "line_no", "position", "token", "kind", "dotless")
    )


def starts_with_any(token: Column, characters: str) -> Column:
    """Check whether a token starts with any of ``characters``. Much cheaper than a regex match."""
    return substring(token, 1, 1).isin(*characters)


def _is_partial_token(token: Column) -> Column:
    return starts_with_any(token, "@^PpBb") & terms.matches(token, _PARTIAL_TOKEN)


def _token_shape(raw_token: Column) -> Column:
    """Classify a raw token with a one-character shape code.

    Codes include ``s`` (bare string), ``t`` (language tag), ``P`` or ``B`` (directive keyword),
    ``:`` (prefix) and ``i`` (prefixed name).
    """
    first_char = substring(raw_token, 1, 1)
    return (
        when(
            first_char.isin('"', "'"),
            when(terms.matches(raw_token, STRING), "s").otherwise("?"),
        )
        .when(first_char == "@", "t")
        .when((first_char == "<") | _is_partial_token(raw_token), upper(first_char))
        .when(
            ~raw_token.contains(":")
            | raw_token.endswith(">")
            | terms.is_blank_node(raw_token),
            "?",
        )
        .when(raw_token.endswith(":") & terms.matches(raw_token, _PREFIX), ":")
        .otherwise("i")
    )


def _extract_matches(lines_df: DataFrame, n_blocks: int | None) -> DataFrame:
    raw_token = col("found")
    starts_directive = raw_token.isin(*_DIRECTIVE_KEYWORDS) & (size("matches") > 2)
    is_partial = (_is_partial_token(raw_token) & ~starts_directive).alias("is_part")

    def is_punctuation_at(offset: int) -> Column:
        return (
            get("matches", col("match_no") + offset)
            .isin(*_PUNCTUATION)
            .eqNullSafe(True)
        )

    # Punctuation is never part of a split token, so one punctuation token is enough to keep the
    # other matches on its line separate during the merge.
    can_skip_merge = (
        is_punctuation_at(-1) & (is_punctuation_at(0) | is_punctuation_at(1))
    ) | (is_punctuation_at(-2) & is_punctuation_at(0))
    matches_df = materialize(
        lines_df.withColumn(
            "matches", regexp_extract_all("line_text", lit(_NEXT_TOKEN))
        )
        .select("*", posexplode_outer("matches").alias("match_no", "found"))
        .filter(~raw_token.startswith("#"))
        .select(
            "file_path",
            "line_no",
            "match_no",
            "found",
            is_partial,
            can_skip_merge.alias("is_idle"),
        ),
        "turtle-tokens",
    )
    split_token_files_df = materialize_lookup_table(
        matches_df.filter("is_part").select("file_path").distinct(), "parted-files"
    )
    if split_token_files_df.isEmpty():
        return matches_df
    candidates_df = matches_df.filter("NOT is_idle")
    merged_df = _merge_token_parts(
        candidates_df.join(split_token_files_df, "file_path", "left_semi"), n_blocks
    )
    is_merge_input = (col("file_path") == col("parted_path")) & ~col("is_idle")
    passthrough_df = matches_df.join(
        split_token_files_df.toDF("parted_path"), is_merge_input, "left_anti"
    )
    return passthrough_df.union(merged_df.select(matches_df.columns))


def _merge_token_parts(matches_df: DataFrame, n_blocks: int | None) -> DataFrame:
    """Merge each split token into its first part, using a window of two rows on either side."""
    raw_token = col("found")
    order_columns = ["line_no", "match_no"]

    def build_merged_token(window: WindowSpec) -> Column:
        def concat_range(
            column: str, first_offset: int, last_offset: int, separator: str = ""
        ) -> Column:
            offsets = range(first_offset, last_offset + 1)
            parts = [
                lead(column, offset).over(window) if offset else column
                for offset in offsets
            ]
            return concat_ws(separator, *parts)

        is_continuation = (
            concat_range("shape", -1, 0).isin(*_TWO_PART_SHAPES)
            | concat_range("shape", -1, 1).isin(*_THREE_PART_SHAPES)
            | concat_range("shape", -2, 0).isin(*_THREE_PART_SHAPES)
        )
        return (
            when(is_continuation, None)
            .when(
                concat_range("shape", 0, 1).isin(*_TWO_PART_SHAPES),
                concat_range("found", 0, 1, " "),
            )
            .when(
                concat_range("shape", 0, 2).isin(*_THREE_PART_SHAPES),
                concat_range("found", 0, 2, " "),
            )
            .otherwise(raw_token)
        )

    tokens_df = matches_df.withColumn("shape", _token_shape(raw_token))
    tokens_df = with_bounded_window(
        tokens_df,
        ["file_path"],
        order_columns,
        "whole",
        build_merged_token,
        2,
        n_blocks,
    )
    return tokens_df.filter(col("whole").isNotNull()).withColumn("found", col("whole"))
