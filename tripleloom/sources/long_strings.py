"""Merge the lines of multiline Turtle strings, so that no token spans multiple rows.

A line starts in one of three states: outside any long string, or inside one of the two kinds. The
state depends on all preceding lines in the file, so each line with triple quotes first computes its
end state for each start state. These transition tables are then composed per block and per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from tripleloom.operators.joins import anti_join, semi_join
from tripleloom.operators.ordered import scan
from tripleloom.sources.turtle_tokens import (
    UNCLOSED_LONG_STRING,
    LONG_QUOTES,
    STARTS_WITH_LONG_STRING,
)
from tripleloom.workspace import materialize

BLOCK_LINES = 4_096

# The open string delimiter for each state. State 0 means outside any long string.
_OPEN_QUOTES = ("", *LONG_QUOTES)


def join_long_strings(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Append each line that starts inside a string to the line that opened the string.

    If a file ends inside a string, its continuation lines are not merged. They are replaced with
    a placeholder that fails to parse.
    """
    text = col("line_text")
    text_by_state = [concat(lit(quotes), text) for quotes in _OPEN_QUOTES]
    transitions = array(*map(_state_after, text_by_state)).alias("moves")
    closes_string = array(
        *[line.rlike(STARTS_WITH_LONG_STRING) for line in text_by_state]
    ).alias("closes")
    quote_lines = lines.filter(
        text.contains(LONG_QUOTES[0]) | text.contains(LONG_QUOTES[1])
    )
    quote_lines = materialize(
        quote_lines.select("file_path", "line_no", transitions, closes_string), "quotes"
    )
    if quote_lines.isEmpty():
        return lines

    states = materialize(_states(quote_lines, block_lines), "quote-states")
    state_before = col("before")
    state_after = col("after")
    line_no = col("line_no")
    closing_lines = states.join(quote_lines, ["file_path", "line_no"]).filter(
        col("closes")[state_before]
    )
    last_closing_lines = closing_lines.groupBy("file_path").agg(
        F.max(line_no).alias("closed_at")
    )
    affected_lines = semi_join(lines, quote_lines, "file_path").join(
        states, ["file_path", "line_no"], "left"
    )
    context = {"state": state_after, "opened_at": when(state_before == 0, line_no)}
    in_string = col("state") > 0
    is_terminated = line_no <= col("closed_at")
    merged_lines = (
        scan(affected_lines, ["file_path"], ["line_no"], previous=context)
        .join(last_closing_lines, "file_path", "left")
        .select(
            "file_path",
            when(in_string & is_terminated, col("opened_at"))
            .otherwise(line_no)
            .alias("first_line"),
            struct(
                line_no,
                when(in_string & ~is_terminated.eqNullSafe(True), "?")
                .otherwise(text)
                .alias("text"),
            ).alias("line"),
        )
        .groupBy("file_path", col("first_line").alias("line_no"))
        .agg(
            array_join(sort_array(collect_list("line"))["text"], "\n").alias(
                "line_text"
            )
        )
    )
    return anti_join(lines, quote_lines, "file_path").unionByName(merged_lines)


def _state_after(text: Column) -> Column:
    quotes = regexp_extract(text, UNCLOSED_LONG_STRING, 1)
    return (array_position(lit(list(_OPEN_QUOTES)), quotes) - 1).cast("int")


def _states(quote_lines: DataFrame, block_lines: int) -> DataFrame:
    """Compute the state ``before`` and ``after`` each line that contains triple quotes."""

    def collect_sorted_steps(order_column: str) -> Column:
        return sort_array(collect_list(struct(order_column, "moves"))).alias("steps")

    def compute_end_state(start_state: int) -> Column:
        return aggregate(
            "steps", lit(start_state), lambda state, step: step["moves"][state]
        )

    block = floor(col("line_no") / block_lines).alias("block")
    blocks = quote_lines.groupBy("file_path", block).agg(
        collect_sorted_steps("line_no")
    )
    file_transitions = (
        blocks.withColumn(
            "moves", array(*map(compute_end_state, range(len(_OPEN_QUOTES))))
        )
        .groupBy("file_path")
        .agg(collect_sorted_steps("block"), lit(0).alias("before"))
    )
    block_start_states = _explode_state_transitions(file_transitions).select(
        "file_path", "block", "before"
    )
    return _explode_state_transitions(
        blocks.join(block_start_states, ["file_path", "block"])
    ).select(
        "file_path", "line_no", "before", col("moves")[col("before")].alias("after")
    )


def _explode_state_transitions(df: DataFrame) -> DataFrame:
    """Explode ``steps`` into one row per step, with the state ``before`` that step."""

    def apply_transition(acc: Column, step: Column) -> Column:
        return struct(
            step["moves"][acc["state"]].alias("state"),
            concat(acc["trail"], acc["state"].cast("string")).alias("trail"),
        )

    initial = struct(col("before").alias("state"), lit("").alias("trail"))
    states = split(aggregate("steps", initial, apply_transition)["trail"], "").cast(
        "array<int>"
    )
    return (
        df.select("file_path", "steps", states.alias("before"))
        .select("file_path", inline(arrays_zip("steps", "before")))
        .select("file_path", "steps.*", "before")
    )
