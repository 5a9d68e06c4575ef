"""Queries over compound classifications and the class ontology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.classes import editions, graphs, memberships, ontology
from tripleloom.corpus import Corpus
from tripleloom.lookup.attempts import PARENTS
from tripleloom.sources.full_turtle import parse_full_turtle
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import (
    materialize,
    make_unique_path,
    run_in_parallel,
    write_table,
)

EDITION = "/inbox/ontology/classes.ttl"


def classify_compounds(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return the parent classes of each mentioned compound and key, retaining failed lookups."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return memberships.join_lookup_outcomes(
        corpus.pairs_of_interest(), corpus.outcomes(*PARENTS)
    )


def write_class_graphs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Publish both class graphs for every loaded release, and return the lines written."""
    corpus = Corpus(spark, data_dir, vocabulary)
    output_dir = output or make_unique_path(spark, "class-graphs")
    answers = corpus.answers(*PARENTS)
    return graphs.publish_releases(
        corpus.mentions(), corpus.links(), answers, output_dir, vocabulary
    )


def classification_coverage(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Count mentioned compounds per release that are linked, looked up, answered and classified."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return memberships.coverage(
        corpus.mentions(), corpus.links(), corpus.outcomes("direct_parent")
    )


def class_cooccurrence(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Mine association rules, with confidence and lift, for classes that co-occur on compounds."""
    return memberships.mine_association_rules(
        Corpus(spark, data_dir, vocabulary).memberships()
    )


def class_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the ontology."""
    return ontology.ancestors(Corpus(spark, data_dir).table("class_terms"))


def infer_memberships(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Infer each compound's transitive class memberships and write them to a table."""
    corpus = Corpus(spark, data_dir, vocabulary)
    inferred = ontology.infer_transitive_memberships(
        corpus.memberships(), corpus.table("class_terms")
    )
    return write_table(
        inferred, f"{output or make_unique_path(spark, 'inference')}/memberships"
    )


def adopt_ontology_edition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    edition: str = EDITION,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Migrate the stored inferred memberships to a new ontology edition and report the changes."""
    corpus = Corpus(spark, data_dir, vocabulary)
    output = output or make_unique_path(spark, "edition")
    asserted = materialize(corpus.memberships(), "memberships")
    inferred = editions.InferredClasses(spark, f"{output}/memberships")

    def ingest_edition() -> DataFrame:
        lines = corpus.table("inbox_lines").filter(col("file_path") == edition)
        triples = parse_full_turtle(lines, vocabulary).quarantined(
            f"{output}/quarantine"
        )
        return write_table(
            editions.extract_ontology_terms(triples, vocabulary),
            f"{output}/class_terms",
        )

    terms, _ = run_in_parallel(
        spark,
        ingest_edition,
        lambda: inferred.start_from(asserted, corpus.table("class_terms")),
    )
    return inferred.adopt(asserted, terms)


def most_specific_classes(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return each compound's classes, excluding those implied by a more specific one."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return ontology.filter_most_specific(
        corpus.memberships(), corpus.table("class_terms")
    )


def class_rollup(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Count compounds and publications per class, including all descendant classes."""
    corpus = Corpus(spark, data_dir, vocabulary)
    direct = corpus.memberships(direct_only=True)
    return ontology.compute_rollup(
        direct, corpus.mention_pairs(), corpus.table("class_terms")
    )


def replace_obsolete_classes(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return each membership in an obsolete class with its current replacement class."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return ontology.find_membership_replacements(
        corpus.memberships(), corpus.table("class_terms")
    )


def audit_class_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find class ids in service responses that are obsolete or missing from the ontology."""
    corpus = Corpus(spark, data_dir)
    return ontology.find_invalid_class_ids(
        corpus.answers(*PARENTS), corpus.table("class_terms")
    )


def audit_ontology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles, invalid parents, unresolved replacements, and missing or duplicate names."""
    return ontology.validate_ontology(Corpus(spark, data_dir).table("class_terms"))
