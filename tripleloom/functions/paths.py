"""Column expressions for slash-separated paths and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    lit,
    nullif,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    when,
)


def last_segment(path: Column) -> Column:
    """Return the last non-empty segment of ``path``, or null if there is none."""
    return nullif(substring_index(rtrim(path, lit("/")), "/", -1), lit(""))


def relative_segments(path: Column, base_dir: str) -> Column:
    """Return the segments of ``path`` relative to ``base_dir``, or null for paths outside it."""
    prefix = base_dir.rstrip("/") + "/"
    return when(path.startswith(prefix), split(substr(path, lit(len(prefix) + 1)), "/"))


def is_at_depth(path: Column, base_dir: str, depth: int) -> Column:
    """Return whether ``path`` is ``base_dir`` followed by exactly ``depth`` non-empty segments."""
    segments = relative_segments(path, base_dir)
    return (
        path.startswith(base_dir.rstrip("/") + "/")
        & (size(segments) == depth)
        & ~array_contains(segments, "")
    )
