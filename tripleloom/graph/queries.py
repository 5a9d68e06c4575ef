"""Queries, validation and transformations for the triples in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripleloom.catalog.manifests import KEY_DATASET, TYPE_DATASET, extract_release_name
from tripleloom.catalog.store import TableStore
from tripleloom.corpus import SUPERCLASS, Corpus
from tripleloom.graph import changes, identity, relations, subgraph
from tripleloom.graph.merging import merge_dumps
from tripleloom.graph.patterns import (
    Pattern,
    find_matching_triples,
    solutions,
    join_optional_patterns,
    exclude_matches,
)
from tripleloom.graph.relations import LINK_PREDICATE, LEGACY_LINK_PREDICATE
from tripleloom.sources.full_turtle import parse_full_turtle
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import make_unique_path, write_table

# Patterns use prefixed names, which each query expands to full IRIs with its vocabulary.
PatternTerms = tuple[str, str, str]
TRIPLE_PATTERNS = {
    "reviews": ("?x", "rdf:type", "fabio:ReviewArticle"),
    "about_compound": ("?x", "?y", "compound:CID900000001"),
    "placeholder": ("inchikey:ZZZZZZZZZZZZZZ-ZZZZZZZZSA-N", LINK_PREDICATE, "?x"),
    "self_citing": ("?x", "cito:cites", "?x"),
}
KEYS_IN_ARTICLES = (
    ("?publication", "rdf:type", "fabio:JournalArticle"),
    ("?publication", "cito:discusses", "?compound"),
    ("?key_iri", LINK_PREDICATE, "?compound"),
)
COMPOUNDS_IN_REVIEWS = (
    ("?review", "rdf:type", "fabio:ReviewArticle"),
    ("?review", "cito:discusses", "?compound"),
)
CITATIONS_ON_ONE_COMPOUND = (
    ("?citing", "cito:cites", "?cited"),
    ("?citing", "cito:discusses", "?compound"),
    ("?cited", "cito:discusses", "?compound"),
)

# Landing directory for partner dumps, and the mapping from partner to local namespaces.
PARTNER_FOLDER = "/inbox/partner/"
PARTNER_NAMESPACES = {
    "https://data.example.net/": "http://example.org/",
    "https://data.example.net/doc/": "http://example.org/reference/",
    "https://terms.example.net/resource/": "http://example.org/sio/",
}


def links_of_interest(
    spark: SparkSession,
    data_dir: str,
    predicates: Sequence[str] = (LINK_PREDICATE, LEGACY_LINK_PREDICATE),
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Return the key dump rows that link to a mentioned compound, with their source files."""
    corpus = Corpus(spark, data_dir, vocabulary)
    mentioned_links = relations.filter_mentioned_links(
        corpus.links(predicates), corpus.mentions()
    )
    return mentioned_links.select("cid", "inchikey", "p", "source_file")


def match_triple_patterns(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, PatternTerms] = TRIPLE_PATTERNS,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Return the triples in the full graph that match each named pattern."""
    expanded = {
        name: Pattern.of(*terms, vocabulary) for name, terms in patterns.items()
    }
    return find_matching_triples(Corpus(spark, data_dir).triples(), expanded)


def join_graph_pattern(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[PatternTerms] = KEYS_IN_ARTICLES,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Evaluate a graph pattern. The default matches journal articles, their compounds and keys."""
    triples = Corpus(spark, data_dir).triples().filter(col("o_kind") == "iri")
    return solutions(triples, _expand_patterns(patterns, vocabulary))


def join_cyclic_pattern(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return citations where both publications discuss the same compound."""
    triples = Corpus(spark, data_dir).triples(["mention_triples", "reference_triples"])
    patterns = _expand_patterns(CITATIONS_ON_ONE_COMPOUND, vocabulary)
    return solutions(triples.filter(col("o_kind") == "iri"), patterns)


def join_optional_pattern(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return compounds discussed in uncited reviews, left-joined with their keys."""
    triples = Corpus(spark, data_dir).triples().filter(col("o_kind") == "iri")
    reviews = solutions(triples, _expand_patterns(COMPOUNDS_IN_REVIEWS, vocabulary))
    citation = Pattern.of("?citing", "cito:cites", "?review", vocabulary)
    link = Pattern.of("?key_iri", LINK_PREDICATE, "?compound", vocabulary)
    return join_optional_patterns(
        exclude_matches(reviews, triples, [citation]), triples, [link]
    )


def mention_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples added and removed between consecutive mention releases."""
    return changes.diff_consecutive_releases(
        Corpus(spark, data_dir).table("mention_triples")
    )


def key_release_diff(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return compounds whose keys changed between the two latest key releases."""
    store = TableStore(spark, data_dir, vocabulary=vocabulary)
    releases = store.newest_releases(store.layout.manifests, 2)
    dumps = store.read_dumps(
        KEY_DATASET, [store.layout.manifest(name) for name in releases]
    )
    links = relations.links(dumps.triples, vocabulary=vocabulary)
    return changes.find_rekeyed_compounds(
        links, extract_release_name(col("file_path")) == releases[0]
    )


def migrate_legacy_predicate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Merge the key dumps into a deduplicated table that uses the current link predicate."""
    merged = changes.rename_predicate(
        Corpus(spark, data_dir).table("key_triples"),
        vocabulary.iri(LEGACY_LINK_PREDICATE),
        vocabulary.iri(LINK_PREDICATE),
    )
    return write_table(
        merged, f"{output or make_unique_path(spark, 'migration')}/key_graph"
    )


def merge_partner_graph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespaces: Mapping[str, str] = PARTNER_NAMESPACES,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write the full graph merged with a partner's dumps and return merge counts per predicate."""
    corpus = Corpus(spark, data_dir)
    lines = corpus.table("inbox_lines").filter(
        col("file_path").startswith(PARTNER_FOLDER)
    )
    out_dir = output or make_unique_path(spark, "merged-graph")
    return merge_dumps(
        corpus.triples(), parse_full_turtle(lines, vocabulary), namespaces, out_dir
    )


def extract_class_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    superclass: str = SUPERCLASS,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write the subgraph for a superclass: its compounds' keys, mentions and publications."""
    corpus = Corpus(spark, data_dir, vocabulary)
    triples = subgraph.extract_compound_subgraph(
        corpus.compounds_in(superclass),
        corpus.table("key_triples"),
        corpus.table("mention_triples"),
        corpus.table("reference_triples"),
        vocabulary,
    )
    return write_table(
        triples, f"{output or make_unique_path(spark, 'extract')}/subgraph"
    )


def validate_identifiers(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return malformed publication, compound and key identifiers, which would fail to join."""
    corpus = Corpus(spark, data_dir)
    return identity.find_malformed_identifiers(
        corpus.table("mention_triples"), corpus.table("key_triples"), vocabulary
    )


def link_conflicts(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Return compounds with multiple keys and keys with multiple compounds, with class counts."""
    corpus = Corpus(spark, data_dir, vocabulary)
    return identity.find_link_conflicts(corpus.links(), corpus.answers("direct_parent"))


def compound_identity_clusters(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Cluster compound records connected directly or transitively by shared InChIKeys."""
    return identity.compute_identity_clusters(
        Corpus(spark, data_dir, vocabulary).links()
    )


def _expand_patterns(
    patterns: Sequence[PatternTerms], vocabulary: Vocabulary
) -> list[Pattern]:
    return [Pattern.of(*terms, vocabulary) for terms in patterns]
