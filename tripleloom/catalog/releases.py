"""Find releases and their files in a store listing.

A listing has the columns ``entry_path``, ``is_dir``, ``size_bytes`` and ``modified_at``, with one
or more identical rows per path. Releases are ordered by modification time, then by name; the last
one is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, struct

from tripleloom.catalog.layout import LAYOUT
from tripleloom.functions.paths import is_at_depth, last_segment, relative_segments
from tripleloom.functions.terms import matches
from tripleloom.operators.joins import spread_join

DATABASE_COLUMNS = ("category", "db_name")
RELEASE_COLUMNS = (*DATABASE_COLUMNS, "release_name")


class NoReleaseError(LookupError):
    """Raised when a database does not have the release that a job requires."""


def list_entries_at_depth(
    listing: DataFrame, depth: int, root: str = LAYOUT.root
) -> DataFrame:
    """List entries ``depth`` levels below ``root``, deriving `RELEASE_COLUMNS` from each path."""
    path = col("entry_path")
    segments = relative_segments(path, root)
    return listing.filter(is_at_depth(path, root, depth)).withColumns(
        {name: get(segments, index) for index, name in enumerate(RELEASE_COLUMNS)}
    )


def list_releases(listing: DataFrame, root: str = LAYOUT.root) -> DataFrame:
    """Return one row per release with `RELEASE_COLUMNS`, ``release_path`` and ``modified_at``."""
    return (
        list_entries_at_depth(listing.filter("is_dir"), 3, root)
        .select(
            *RELEASE_COLUMNS, col("entry_path").alias("release_path"), "modified_at"
        )
        .distinct()
    )


def newest_releases(listing: DataFrame, root: str = LAYOUT.root) -> DataFrame:
    """Return each database's latest release, with its release count in ``n_releases``.

    Databases without releases are omitted.
    """
    latest = F.max(struct("modified_at", "release_name", "release_path"))
    return (
        list_releases(listing, root)
        .groupBy(*DATABASE_COLUMNS)
        .agg(latest.alias("newest"), count("*").alias("n_releases"))
        .select(
            *DATABASE_COLUMNS,
            "newest.release_name",
            "newest.release_path",
            "newest.modified_at",
            "n_releases",
        )
    )


def list_database_releases(listing: DataFrame, database_path: str) -> DataFrame:
    """List the ``release_name`` and ``modified_at`` of a database's releases, with duplicates."""
    path = col("entry_path")
    return listing.filter(col("is_dir") & is_at_depth(path, database_path, 1)).select(
        last_segment(path).alias("release_name"), "modified_at"
    )


def list_latest_release_files(
    listing: DataFrame, pattern: str, root: str = LAYOUT.root
) -> DataFrame:
    """List the direct children of each latest release whose path fully matches ``pattern``."""
    entries = list_entries_at_depth(
        listing.filter(matches(col("entry_path"), pattern)), 4, root
    )
    return (
        spread_join(
            entries, newest_releases(listing, root), RELEASE_COLUMNS, "left_semi"
        )
        .select("entry_path", *RELEASE_COLUMNS, "is_dir", "size_bytes")
        .distinct()
    )
