"""Remap the namespaces in a partner's dumps and merge the triples into a stored graph."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    substr,
    substring,
    when,
)

from tripleloom.functions.terms import TRIPLE_COLUMNS, is_blank_node
from tripleloom.operators.portions import estimate_task_count
from tripleloom.sources.text import ParseResult
from tripleloom.workspace import materialize_with_metrics, run_in_parallel, write_table


def remap_identifiers(triples: DataFrame, namespaces: Mapping[str, str]) -> DataFrame:
    """Replace each IRI's longest matching namespace once, and relabel blank nodes.

    Literal text is unchanged. Blank node labels are hashed together with ``file_path``, which
    makes them unique across files and stable when the same file is reprocessed.
    """

    def remap_iri(iri: Column) -> Column:
        longest_first = sorted(namespaces.items(), key=lambda pair: -len(pair[0]))
        replacements = [
            when(iri.startswith(old), concat(lit(new), substr(iri, lit(len(old) + 1))))
            for old, new in longest_first
        ]
        return coalesce(*replacements, iri)

    def hash_bnode(label: Column) -> Column:
        digest = sha2(concat_ws(" ", label, "file_path"), 256)
        return concat(lit("_:m"), substring(digest, 1, 32))

    s = col("s")
    o = col("o")
    kind = col("o_kind")
    remapped_terms = {
        "s": when(is_blank_node(s), hash_bnode(s)).otherwise(remap_iri(s)),
        "p": remap_iri(col("p")),
        "o": when(kind == "bnode", hash_bnode(o))
        .when(kind == "iri", remap_iri(o))
        .otherwise(o),
        "o_datatype": remap_iri(col("o_datatype")),
    }
    return triples.withColumns(remapped_terms).select(*TRIPLE_COLUMNS)


def merge_dumps(
    graph: DataFrame, dumps: ParseResult, namespaces: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write the deduplicated union to ``<output_dir>/graph`` and return counts per predicate.

    Each output triple has ``was_known`` and ``is_incoming`` flags. Malformed statements from the
    dumps are written to ``<output_dir>/quarantine``.
    """
    spark = graph.sparkSession
    incoming = col("incoming")
    (incoming_triples, metrics), n_existing, _ = run_in_parallel(
        spark,
        lambda: materialize_with_metrics(
            remap_identifiers(dumps.triples, namespaces), "incoming"
        ),
        graph.count,
        lambda: dumps.quarantined(f"{output_dir}/quarantine"),
    )
    merged = (
        graph.select(*TRIPLE_COLUMNS, lit(False).alias("incoming"))
        .union(incoming_triples.withColumn("incoming", lit(True)))
        .repartition(
            estimate_task_count(spark, n_existing + metrics["n_rows"]), *TRIPLE_COLUMNS
        )
        .groupBy(*TRIPLE_COLUMNS)
        .agg(
            bool_or(~incoming).alias("was_known"),
            bool_or(incoming).alias("is_incoming"),
        )
    )
    return (
        write_table(merged, f"{output_dir}/graph")
        .groupBy("p")
        .agg(
            count_if("was_known").alias("n_before"),
            count_if("is_incoming").alias("n_incoming"),
            count("*").alias("n_after"),
            count_distinct("s").alias("n_subjects"),
        )
    )
