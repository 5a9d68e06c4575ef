"""Export jobs for a data folder's triples. ``output`` defaults to a new shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.classes.ontology import build_ontology_triples
from tripleloom.corpus import Corpus
from tripleloom.sinks.rdf import write_ntriples, write_turtle
from tripleloom.sinks.text import read_output_lines
from tripleloom.sources.tables import read_table
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path


def export_ntriples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the publication metadata as N-Triples, and return the distinct lines written."""
    return _round_trip_ntriples(
        read_table(spark, data_dir, "reference_triples"), output
    )


def export_ontology(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write the ontology, which defines the published classes' names and parents, as N-Triples."""
    terms = read_table(spark, data_dir, "class_terms")
    return _round_trip_ntriples(build_ontology_triples(terms, vocabulary), output)


def export_turtle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write the key triples as compact Turtle, and return each subject's statement."""
    output = output or make_unique_path(spark, "turtle-export")
    namespaces = vocabulary.namespaces("inchikey", "compound", "sio", "rdf", "xsd")
    triples = read_table(spark, data_dir, "key_triples")
    return write_turtle(
        triples, f"{output}/triples.ttl", f"{output}/quarantine", namespaces
    )


def _round_trip_ntriples(triples: DataFrame, output: str | None) -> DataFrame:
    output = output or make_unique_path(triples.sparkSession, "ntriples-export")
    write_ntriples(triples, f"{output}/triples.nt", f"{output}/quarantine")
    return read_output_lines(triples.sparkSession, f"{output}/triples.nt").distinct()
