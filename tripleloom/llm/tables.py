"""Input table loading and DataFrame helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripleloom import files
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import materialize_lookup_table, materialize

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``.

    ``documents`` requires ``doc_id`` and ``text``, plus ``lang`` to train language identification.
    ``labels`` requires ``doc_id`` and ``quality``, ``benchmark`` requires ``item_id`` and ``text``,
    and ``pages`` requires ``page_id``, ``url`` and ``html``.
    """
    return spark.read.parquet(files.escape_glob(f"{data_dir}/{name}.parquet"))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_cols``.

    Rows with a null ID are dropped, and null text is replaced with an empty string.
    """
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text per ``doc_id``; ties go to the text that sorts last."""
    canonical_rows = _resolve_duplicate_ids(docs)
    return (
        _nest_rows(docs)
        .join(canonical_rows, "doc_id", "left_anti")
        .union(canonical_rows)
        .select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return one text per ``doc_id``, for operators that use it as a lookup key."""
    return deduplicate_by_doc_id(select_texts(docs))


def update_texts(docs: DataFrame, changes: DataFrame, text_expr: Column) -> DataFrame:
    """Update ``text`` for documents that have a row in ``changes``, preserving all other columns.

    ``text_expr`` may reference the old ``text`` and the columns of ``changes``. Rows with the same
    ID all start from the text selected by `deduplicate_by_doc_id`.
    """
    canonical_rows = _resolve_duplicate_ids(docs.select("doc_id", "text")).toDF(
        "doc_id", "deciding"
    )
    flagged_changes = changes.withColumn("changed", lit(True))
    old_text = coalesce("deciding.text", "row.text")
    new_text = when(col("changed"), text_expr).otherwise(old_text)
    return (
        _nest_rows(docs)
        .join(canonical_rows, "doc_id", "left")
        .join(flagged_changes, "doc_id", "left")
        .withColumn("text", coalesce(old_text, lit("")))
        .select(col("row").withField("text", new_text).alias("row"))
        .select("row.*")
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join document ``text`` onto the materialized ``df``.

    When ``df`` has few documents, the semi join avoids shuffling unmatched texts.
    """
    doc_ids = materialize_lookup_table(df.select("doc_id"), "wanted")
    return texts.join(doc_ids, "doc_id", "left_semi").join(df, "doc_id")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded``."""
    remaining = docs.join(
        materialize_lookup_table(excluded.select("doc_id"), "unwanted"),
        "doc_id",
        "left_anti",
    )
    return remaining.filter(col("doc_id").isNotNull()).to(docs.schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with small Arrow batches, zstd compression and eager shuffle cleanup."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            conf.set(name, value)
        return materialize(df, label)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def find_exact_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Map each duplicate's ``key`` to ``original``, the smallest key with the same ``digest``."""
    originals = (
        df.groupBy("digest")
        .agg(F.min(key).alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    return (
        spread_join(df.select("digest", key), originals, "digest")
        .filter(col(key) != col("original"))
        .select(key, "original")
    )


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows by ``doc_id`` hash, independent of partitioning.

    Prefiltering to about twice that size limits the rows that tasks send to the final sort.
    """
    normalized_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction)
        .orderBy(normalized_hash, "doc_id")
        .limit(size)
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row with a non-null ``doc_id`` in a ``row`` struct to avoid name collisions."""
    return docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )


def _resolve_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Select the canonical ``row`` per duplicated ``doc_id``. Reads no text if IDs are unique."""
    nested_rows = _nest_rows(docs)
    text = col("row.text")
    counts = nested_rows.groupBy("doc_id").count()
    duplicate_ids = materialize_lookup_table(
        counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return nested_rows.limit(0)
    longest_row = max_by("row", struct(length(text), text)).alias("row")
    canonical_rows = (
        nested_rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
    )
    return store(canonical_rows, "deciding-rows")
