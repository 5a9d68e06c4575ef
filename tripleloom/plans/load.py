"""Restart-safe loading of RDF files into a single queryable triple table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from tripleloom.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleloom.operators.columns import union_with_source
from tripleloom.operators.joins import spread_join
from tripleloom.sinks.commits import CommitLog
from tripleloom.sources.ntriples import parse_ntriples
from tripleloom.sources.text import MALFORMED_SCHEMA, read_lines
from tripleloom.sources.turtle import parse_turtle
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import (
    create_empty_table,
    materialize_lookup_table,
    read_parquet,
    run_in_parallel,
    scratch_tables,
    write_table,
)

FILE_KEY = ("syntax", "file_path")
PREDICATE_BUCKETS = 64

_FILE_SCHEMA = "syntax string, file_path string"
_SCHEMAS = {
    "files": _FILE_SCHEMA,
    "triples": f"{_FILE_SCHEMA}, {TRIPLE_SCHEMA}, predicate_bucket int",
    "quarantine": f"syntax string, {MALFORMED_SCHEMA}",
}


class TripleStore:
    """A triple table partitioned by predicate, with a quarantine table and a log of loaded files.

    Each load is a single commit, so an interruption loses only the load in progress. Reads return
    the rows from each file's latest load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Vocabulary = VOCABULARY
    ):
        self._spark = spark
        self._log = CommitLog(spark, folder)
        self._parsers = {
            "ntriples": parse_ntriples,
            "turtle": partial(parse_turtle, vocabulary=vocabulary),
        }

    def load(self, lines: Mapping[str, DataFrame], replace: bool = False) -> None:
        """Load complete files from DataFrames of lines keyed by syntax, ``ntriples`` or ``turtle``.

        Previously loaded files are skipped, or reloaded if ``replace`` is set.
        """
        files_to_load = union_with_source(lines, "syntax").select(*FILE_KEY).distinct()
        if not replace:
            files_to_load = files_to_load.join(
                self._all_loads("files"), list(FILE_KEY), "left_anti"
            )
        with scratch_tables(self._spark):
            self._load_files(
                lines, materialize_lookup_table(files_to_load, "files-to-load")
            )

    def load_paths(
        self, paths: Mapping[str, Sequence[str]], replace: bool = False
    ) -> None:
        """`load` the files and folders listed for each syntax. Skipped files are never copied."""

        def read_new_lines(syntax: str) -> DataFrame:
            loaded_files = (
                self._all_loads("files")
                .filter(col("syntax") == syntax)
                .select("file_path")
            )
            skipped_files = (
                None
                if replace
                else materialize_lookup_table(loaded_files, "loaded-files")
            )
            return read_lines(self._spark, paths[syntax], skipped_files)

        with scratch_tables(self._spark):
            if lines := {
                syntax: read_new_lines(syntax) for syntax in paths if paths[syntax]
            }:
                self.load(lines, replace)

    def triples(self, predicate: str | None = None) -> DataFrame:
        """Return the stored triples. Filtering by a ``predicate`` IRI prunes to one partition."""
        df = self._current("triples")
        if predicate is not None:
            bucket_filter = col("predicate_bucket") == _bucket(lit(predicate))
            df = df.filter(bucket_filter & (col("p") == predicate))
        return df.select(*TRIPLE_COLUMNS, *FILE_KEY)

    def quarantine(self) -> DataFrame:
        """Return the statements that failed to parse, with their file, lines and reason."""
        return self._current("quarantine")

    def report(self) -> DataFrame:
        """Count triples, distinct triples, predicates and malformed statements per loaded file."""
        triple_counts = (
            self.triples()
            .groupBy(*FILE_KEY, *TRIPLE_COLUMNS)
            .count()
            .groupBy(*FILE_KEY)
            .agg(
                F.sum("count").alias("n_triples"),
                count("*").alias("n_distinct"),
                count_distinct("p").alias("n_predicates"),
            )
        )
        malformed_counts = (
            self.quarantine().groupBy(*FILE_KEY).agg(count("*").alias("n_broken"))
        )
        loaded_files = self._latest_loads().drop("load_no")
        return (
            loaded_files.join(triple_counts, list(FILE_KEY), "left")
            .join(malformed_counts, list(FILE_KEY), "left")
            .fillna(0)
        )

    def _load_files(
        self, lines: Mapping[str, DataFrame], files_to_load: DataFrame
    ) -> None:
        parsed = {}
        for (syntax,) in files_to_load.select("syntax").distinct().collect():
            syntax_files = files_to_load.filter(col("syntax") == syntax)
            syntax_lines = spread_join(lines[syntax], syntax_files, "file_path", "semi")
            parsed[syntax] = self._parsers[syntax](syntax_lines)
        if not parsed:
            return
        triples = union_with_source(
            {syntax: result.triples for syntax, result in parsed.items()}, "syntax"
        )
        malformed = union_with_source(
            {syntax: result.broken for syntax, result in parsed.items()}, "syntax"
        )
        bucketed = triples.withColumn("predicate_bucket", _bucket(col("p")))
        with self._log.commit("load") as commit:
            run_in_parallel(
                self._spark,
                lambda: write_table(
                    bucketed, f"{commit.folder}/triples", ["predicate_bucket"]
                ),
                lambda: write_table(malformed, f"{commit.folder}/quarantine"),
                lambda: write_table(files_to_load, f"{commit.folder}/files"),
            )

    def _all_loads(self, table: str) -> DataFrame:
        schema = _SCHEMAS[table]
        loads = [
            read_parquet(self._spark, schema, f"{commit.folder}/{table}").withColumn(
                "load_no", lit(commit.version)
            )
            for commit in self._log.commits()
        ]
        return reduce(
            DataFrame.unionByName,
            loads,
            create_empty_table(self._spark, f"{schema}, load_no int"),
        )

    def _latest_loads(self) -> DataFrame:
        return (
            self._all_loads("files")
            .groupBy(*FILE_KEY)
            .agg(F.max("load_no").alias("load_no"))
        )

    def _current(self, table: str) -> DataFrame:
        df = spread_join(
            self._all_loads(table), self._latest_loads(), [*FILE_KEY, "load_no"], "semi"
        )
        return df.drop("load_no")


def _bucket(predicate: Column) -> Column:
    return pmod(xxhash64(predicate), lit(PREDICATE_BUCKETS)).cast("int")
