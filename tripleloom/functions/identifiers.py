"""Conversions between IRIs and the short ids of compounds, InChIKeys and classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substr, substring_index, when

from tripleloom.vocabulary import VOCABULARY, Vocabulary


def strip_namespace(iri: Column, namespace: str) -> Column:
    """Remove every occurrence of ``namespace`` from ``iri``; non-matching values are unchanged."""
    return replace(iri, lit(namespace), lit(""))


def mint_iri(namespace: str, local_id: Column) -> Column:
    """Build an IRI by appending ``local_id`` to ``namespace``."""
    return concat(lit(namespace), local_id.cast("string"))


def class_iri(class_id: Column, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """Convert a class id such as ``CHEMONTID:7000003`` to an IRI; other values are unchanged."""
    return replace(class_id, lit("CHEMONTID:"), lit(vocabulary.iri("obo:CHEMONTID_")))


def extract_class_id(iri: Column, vocabulary: Vocabulary = VOCABULARY) -> Column:
    """Extract the id from a class IRI, or return null for any other IRI."""
    prefix = vocabulary.iri("obo:CHEMONTID_")
    local_id = substr(iri, lit(len(prefix) + 1))
    return when(iri.startswith(prefix), concat(lit("CHEMONTID:"), local_id))


def skeleton(inchikey: Column) -> Column:
    """Return the first (connectivity) block of an InChIKey, which stereoisomers share."""
    return substring_index(inchikey, "-", 1)
