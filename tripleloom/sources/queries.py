"""Queries that parse the RDF text archived in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.operators.columns import union_with_source
from tripleloom.sources.full_turtle import parse_full_turtle
from tripleloom.sources.ntriples import parse_ntriples
from tripleloom.sources.tables import read_table
from tripleloom.sources.turtle import parse_turtle
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path


def scan_full_turtle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Parse all Turtle files into triples with the full grammar, quarantining malformed input."""
    parsed = parse_full_turtle(read_table(spark, data_dir, "turtle_lines"), vocabulary)
    return parsed.quarantined(
        f"{output or make_unique_path(spark, 'turtle-scan')}/quarantine"
    )


def report_broken_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of each malformed RDF statement, so that none is silently dropped."""
    malformed_by_syntax = {
        "ntriples": parse_ntriples(read_table(spark, data_dir, "mention_lines")).broken,
        "turtle": parse_turtle(read_table(spark, data_dir, "turtle_lines")).broken,
    }
    return union_with_source(malformed_by_syntax, "syntax")
