"""Extract mention, link and property relations from triples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripleloom.functions.identifiers import strip_namespace
from tripleloom.functions.terms import OBJECT_COLUMNS
from tripleloom.operators.joins import semi_join
from tripleloom.vocabulary import VOCABULARY, Vocabulary

# The predicate linking an InChIKey to its compound, and the legacy name used in older dumps.
LINK_PREDICATE = "sio:SIO_000011"
LEGACY_LINK_PREDICATE = "sio:is-attribute-of"
LINK_PREDICATES = (LINK_PREDICATE,)


def matches_predicate(
    predicate: str, kind: str = "iri", vocabulary: Vocabulary = VOCABULARY
) -> Column:
    """Check whether a triple has the given predicate (a prefixed name) and object kind."""
    return (col("p") == vocabulary.iri(predicate)) & (col("o_kind") == kind)


def mentions(triples: DataFrame) -> DataFrame:
    """Return all triples with an IRI object as ``publication`` and ``compound`` rows."""
    return triples.filter(col("o_kind") == "iri").withColumnsRenamed(
        {"s": "publication", "o": "compound"}
    )


def links(
    triples: DataFrame,
    predicates: Sequence[str] = LINK_PREDICATES,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Extract links from ``inchikey`` to ``compound``, with the compound's local ID as ``cid``."""
    is_link = col("p").isin([vocabulary.iri(name) for name in predicates])
    return (
        triples.filter(is_link & (col("o_kind") == "iri"))
        .withColumns(
            {
                "compound": col("o"),
                "cid": strip_namespace(col("o"), vocabulary.compound),
                "inchikey": strip_namespace(col("s"), vocabulary.inchikey),
            }
        )
        .drop("s", *OBJECT_COLUMNS)
    )


def filter_mentioned_links(links_df: DataFrame, mentions_df: DataFrame) -> DataFrame:
    """Return the links whose compound is mentioned at least once."""
    return semi_join(links_df, mentions_df, "compound")


def select_iri_property(
    triples: DataFrame, predicate: str, vocabulary: Vocabulary = VOCABULARY
) -> DataFrame:
    """Select ``s`` and ``o`` from triples with the given predicate and an IRI object."""
    return triples.filter(matches_predicate(predicate, "iri", vocabulary)).select(
        "s", "o"
    )
