"""Read releases from a store backed by a file system or by archive tables."""

from __future__ import annotations

import logging
import posixpath
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tripleloom import files
from tripleloom.catalog import manifests
from tripleloom.catalog.layout import LAYOUT, Layout
from tripleloom.catalog.releases import NoReleaseError, list_database_releases
from tripleloom.functions.paths import is_at_depth
from tripleloom.operators.joins import anti_join, semi_join
from tripleloom.sources.full_turtle import read_full_turtle
from tripleloom.sources.ntriples import parse_ntriples, read_ntriples
from tripleloom.sources.tables import read_table
from tripleloom.sources.text import ParseResult
from tripleloom.sources.turtle import parse_turtle, read_turtle
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import materialize_lookup_table

logger = logging.getLogger(__name__)

# The types of input file that a build reads.
INPUTS = ("mentions", "manifests", "dumps")


class Store(ABC):
    """Base class for resolving a store's releases and reading their files."""

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        vocabulary: Vocabulary,
        listing: DataFrame | None,
    ):
        self.spark = spark
        self.layout = layout
        self.vocabulary = vocabulary
        self.listing = listing

    def newest_releases(self, database_path: str, limit: int) -> list[str]:
        """Return up to ``limit`` release names, latest first.

        Raises `NoReleaseError` if the database has no releases.
        """
        names = self._find_releases(database_path, limit)
        if not names:
            raise NoReleaseError(f"{database_path} has no release")
        return names

    def resolve_release(self, database_path: str, name: str | None = None) -> str:
        """Return the named release, defaulting to the latest.

        Raises `NoReleaseError` if the release does not exist.
        """
        if name is None:
            return self.newest_releases(database_path, 1)[0]
        if not self._find_releases(database_path, 1, name):
            raise NoReleaseError(f"{database_path} has no release {name!r}")
        return name

    def read_mentions(self, release: str | None = None) -> ParseResult:
        """Parse the N-Triples files of a mention release, defaulting to the latest."""
        release = self.resolve_release(self.layout.mentions, release)
        return self._read_ntriples(
            f"{self.layout.mentions}/{release}/{self.layout.mention_folder}"
        )

    def resolve_manifest(self, release: str | None = None) -> str:
        """Return the manifest path for a dump release, defaulting to the latest."""
        return self.layout.manifest(
            self.resolve_release(self.layout.manifests, release)
        )

    def listed_files(self, parsed_manifests: ParseResult) -> DataFrame:
        """Return the dump files listed in the manifests. See `manifests.listed_files`."""
        return manifests.listed_files(
            parsed_manifests.triples, self.layout, self.vocabulary
        )

    def dump_files(self, dataset: str, parsed_manifests: ParseResult) -> DataFrame:
        """Return each distinct ``file_path`` of the key or type files listed for ``dataset``."""
        build_inputs = manifests.filter_build_inputs(
            self.listed_files(parsed_manifests)
        )
        return (
            build_inputs.filter(col("dataset") == dataset)
            .select("file_path")
            .distinct()
        )

    def read_dumps(self, dataset: str, manifest_paths: Sequence[str]) -> ParseResult:
        """Parse the key or type files listed in the manifests, in a single scan.

        Malformed manifest statements are also reported, since they may cause files to be missed.
        """
        parsed_manifests = self.read_manifests(manifest_paths)
        dumps = self.read_listed(self.dump_files(dataset, parsed_manifests))
        return ParseResult(
            dumps.triples, dumps.broken.unionByName(parsed_manifests.broken)
        )

    @abstractmethod
    def read_manifests(self, paths: Sequence[str]) -> ParseResult:
        """Parse the given manifests, treating missing files as empty."""

    @abstractmethod
    def read_listed(self, files_df: DataFrame) -> ParseResult:
        """Parse the dump at each ``file_path`` in ``files_df``, treating missing files as empty."""

    @abstractmethod
    def first_missing(self, files_df: DataFrame) -> str | None:
        """Return the first ``file_path`` in sort order that is missing from the store, or None."""

    def _find_releases(
        self, database_path: str, limit: int, name: str | None = None
    ) -> list[str]:
        if self.listing is None:
            dirs = [
                entry
                for entry in files.list_folder(self.spark, database_path)
                if entry.is_dir
            ]
            releases = sorted(
                ((entry.modified_ms, entry.name) for entry in dirs), reverse=True
            )
            return [release for _, release in releases if name in (None, release)][
                :limit
            ]
        releases_df = list_database_releases(self.listing, database_path)
        if name is not None:
            releases_df = releases_df.filter(col("release_name") == name)
        if limit > 1:
            releases_df = releases_df.distinct()
        sorted_df = releases_df.orderBy(desc("modified_at"), desc("release_name"))
        return [row.release_name for row in sorted_df.take(limit)]

    @abstractmethod
    def _read_ntriples(self, folder: str) -> ParseResult:
        """Parse all files under ``folder``, treating a missing directory as empty."""


class FileStore(Store):
    """A store backed by text files under ``layout.root``.

    Releases are discovered by listing directories. Object stores have no directory modification
    times, so for those pass a ``listing`` such as the output of `build_inventory`. The `INPUTS`
    named in ``full_turtle`` are parsed with the full Turtle grammar, which is slower than the
    line-oriented parsers. Dump paths are collected to the driver because Spark's file readers
    require a list of paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout = LAYOUT,
        vocabulary: Vocabulary = VOCABULARY,
        listing: DataFrame | None = None,
        full_turtle: Collection[str] = (),
    ):
        if not layout.root or not files.exists(spark, layout.root):
            raise FileNotFoundError(f"there is no store at {layout.root!r}")
        super().__init__(spark, layout, vocabulary, listing)
        self._full_turtle = full_turtle

    def read_manifests(self, paths: Sequence[str]) -> ParseResult:
        return self._read_turtle(set(paths), "manifests")

    def read_listed(self, files_df: DataFrame) -> ParseResult:
        return self._read_turtle({row.file_path for row in files_df.collect()}, "dumps")

    def first_missing(self, files_df: DataFrame) -> str | None:
        return min(
            self._missing({row.file_path for row in files_df.collect()}), default=None
        )

    def _read_ntriples(self, folder: str) -> ParseResult:
        paths = [folder] if files.exists(self.spark, folder) else []
        if not paths:
            logger.warning("%s is missing and counts as empty", folder)
        if "mentions" in self._full_turtle:
            return read_full_turtle(self.spark, paths, self.vocabulary)
        return read_ntriples(self.spark, paths)

    def _read_turtle(self, paths: set[str], input_type: str) -> ParseResult:
        missing_paths = self._missing(paths)
        for path in sorted(missing_paths):
            logger.warning("%s is missing and counts as empty", path)
        reader = read_full_turtle if input_type in self._full_turtle else read_turtle
        return reader(self.spark, sorted(paths - missing_paths), self.vocabulary)

    def _missing(self, paths: set[str]) -> set[str]:
        return paths - {
            f"{folder}/{entry.name}"
            for folder in set(map(posixpath.dirname, paths))
            for entry in files.list_folder(self.spark, folder)
            if not entry.is_dir
        }


class TableStore(Store):
    """A store archived in the tables ``store_entries``, ``mention_lines`` and ``turtle_lines``."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        layout: Layout = LAYOUT,
        vocabulary: Vocabulary = VOCABULARY,
    ):
        super().__init__(
            spark, layout, vocabulary, read_table(spark, data_dir, "store_entries")
        )
        self._data_dir = data_dir

    def read_all_manifests(self) -> ParseResult:
        """Parse the manifests of all releases."""
        layout, path = self.layout, col("file_path")
        lines = read_table(self.spark, self._data_dir, "turtle_lines").filter(
            is_at_depth(path, layout.manifests, 2)
            & path.endswith(f"/{layout.manifest_file}")
        )
        lines_with_release = lines.withColumn(
            "release_name", manifests.extract_release_name(path)
        )
        releases = list_database_releases(self.listing, layout.manifests)
        return self._parse_turtle(
            semi_join(lines_with_release, releases, "release_name")
        )

    def read_manifests(self, paths: Sequence[str]) -> ParseResult:
        lines = read_table(self.spark, self._data_dir, "turtle_lines")
        return self._parse_turtle(lines.filter(col("file_path").isin(list(paths))))

    def read_listed(self, files_df: DataFrame) -> ParseResult:
        path = col("file_path")
        requested_paths = materialize_lookup_table(
            files_df.select(path), "listed-files"
        )
        # A release's dump paths are contiguous, so a range filter lets the scan skip other files.
        in_range = path.between(*requested_paths.agg(F.min(path), F.max(path)).first())
        lines = read_table(self.spark, self._data_dir, "turtle_lines").filter(in_range)
        return self._parse_turtle(lines.join(requested_paths, "file_path", "left_semi"))

    def first_missing(self, files_df: DataFrame) -> str | None:
        entries = self.listing.withColumnRenamed("entry_path", "file_path")
        return (
            anti_join(files_df, entries, "file_path").agg(F.min("file_path")).first()[0]
        )

    def _read_ntriples(self, folder: str) -> ParseResult:
        lines = read_table(self.spark, self._data_dir, "mention_lines")
        return self._parse_ntriples(
            lines.filter(col("file_path").startswith(f"{folder}/"))
        )

    def _parse_ntriples(self, lines: DataFrame) -> ParseResult:
        return parse_ntriples(lines)

    def _parse_turtle(self, lines: DataFrame) -> ParseResult:
        return parse_turtle(lines, self.vocabulary)
