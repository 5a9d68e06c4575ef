"""Queries that run each operator with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    timestamp_seconds,
)

from tripleloom.llm.capture_index import build_capture_index
from tripleloom.llm.decontamination import detect_contamination
from tripleloom.llm.jaccard_join import jaccard_components
from tripleloom.llm.language_id import identify_languages, fit_language_filters
from tripleloom.llm.linking import Similarity
from tripleloom.llm.paragraph_dedup import find_duplicate_paragraphs
from tripleloom.llm.piece_encoding import PieceModel, encode_documents
from tripleloom.llm.quality_classifier import (
    fit_quality_model,
    extract_quality_features,
    score_quality,
)
from tripleloom.llm.quality_rules import evaluate_quality
from tripleloom.llm.spans import remove_byte_spans, remove_text_spans, span_counts
from tripleloom.llm.suffix_dedup import find_duplicate_spans
from tripleloom.llm.tables import document_texts, read_input, store
from tripleloom.llm.url_filters import filter_urls, create_rules_table
from tripleloom.llm.warc import read_archives, resolve_revisits, write_archives
from tripleloom.workspace import create_scratch_dir

# URL filter rules as (host, path, action).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
GOOD_SCORE = 0.7


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    documents = read_input(spark, data_dir, "documents")
    return jaccard_components(documents, Similarity(shingle_words=3, threshold=0.9))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier documents and hash the remainder."""
    documents = read_input(spark, data_dir, "documents")
    return (
        document_texts(documents)
        .join(find_duplicate_spans(documents), "doc_id", "left")
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            *span_counts("spans"),
            sha2(remove_byte_spans("text", "spans"), 256).alias("kept_sha256"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match benchmark text and hash the matched item IDs."""
    documents, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics, anomaly score and filter result."""
    documents, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(documents, labels)
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a good label, holding out a quarter of the labels."""
    features = extract_quality_features(read_input(spark, data_dir, "documents"))
    model = fit_quality_model(
        features, read_input(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(features, model).select(
        "doc_id", _is_held_out(), "score", predicted
    )


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages seen in earlier documents, and report removal counts."""
    documents = read_input(spark, data_dir, "documents")
    return (
        document_texts(documents)
        .join(find_duplicate_paragraphs(documents), "doc_id", "left")
        .select(
            "doc_id",
            *span_counts("spans"),
            remove_text_spans("text", "spans").alias("text"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to host reputation."""
    return filter_urls(
        read_input(spark, data_dir, "pages"), create_rules_table(spark, URL_RULES)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_input(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_filters(documents.filter(~_is_held_out()))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each record with its capture index entry.

    Pages have no capture timestamp, so the Unix epoch is used for all of them.
    """
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/warc"
    write_archives(
        read_input(spark, data_dir, "pages"), archive_dir, timestamp_seconds(lit(0))
    )
    records = store(
        read_archives(spark, archive_dir, payloads=False).drop("payload"), "records"
    )
    return build_capture_index(store(resolve_revisits(records), "records")).select(
        *(f"capture.{name}" for name in ("page_id", "payload_bytes", "payload_digest")),
        "capture.record_type",
        col("capture.refers_to_page").alias("refers_to"),
        "url_key",
        "capture_no",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    documents = read_input(spark, data_dir, "documents")
    return encode_documents(documents, PieceModel.load(), verify=True)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")
