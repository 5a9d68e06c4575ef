"""N-Triples and Turtle writers. Rows that would make a file invalid are quarantined."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tripleloom.functions import terms
from tripleloom.sinks.text import write_lines
from tripleloom.workspace import (
    materialize,
    materialize_with_cleanup,
    run_in_parallel,
    write_table,
)

# Spark limits a single value to just under 2 GB.
MAX_STATEMENT_BYTES = 2_000_000_000
# Overhead in bytes of a predicate-object pair in an array, excluding its text.
_CLAIM_OVERHEAD = 48

_LOCAL_NAME = r"[A-Za-z0-9_][A-Za-z0-9_-]*+"

# Bit mask that extracts the row index within a partition from monotonically_increasing_id().
_ROW_IN_PARTITION = (1 << 33) - 1


def ntriples_line() -> Column:
    """Serialize a triple row as an N-Triples line."""
    predicate = terms.bracketed(col("p"))
    return concat_ws(
        " ", terms.serialize_subject(), predicate, terms.serialize_object(), lit(".")
    )


def write_ntriples(triples: DataFrame, folder: str, quarantine: str) -> None:
    """Overwrite ``folder`` with N-Triples files, one line per row, without a shuffle.

    Rows that cannot be serialized go to the Parquet table ``quarantine`` with a ``reason``.
    """
    valid, invalid = _split_valid_invalid(triples)
    run_in_parallel(
        triples.sparkSession,
        lambda: write_lines(valid, ntriples_line(), folder),
        lambda: write_table(invalid, quarantine),
    )


def write_turtle(
    triples: DataFrame, folder: str, quarantine: str, namespaces: Mapping[str, str]
) -> DataFrame:
    """Overwrite ``folder`` with self-contained Turtle files that each declare ``namespaces``.

    Returns the ``s`` and ``statement_text`` written. Rows that cannot be serialized go to the
    Parquet table ``quarantine``. Each subject becomes one statement, held in a single Spark value.
    If a subject's distinct triples exceed the size limit, a `ValueError` naming the subject is
    raised and ``folder`` is left unchanged.
    """
    spark, (valid, invalid) = triples.sparkSession, _split_valid_invalid(triples)
    build_statements = partial(_turtle_statements, valid, namespaces)
    statements, _ = run_in_parallel(
        spark,
        lambda: materialize_with_cleanup(spark, build_statements, "turtle-statements"),
        lambda: write_table(invalid, quarantine),
    )
    header = "".join(
        f"@prefix {prefix}: <{iri}> .\n" for prefix, iri in namespaces.items()
    )
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION) == 0
    write_lines(
        statements, concat_ws("", when(is_first_row, header), "statement_text"), folder
    )
    return statements


def _split_valid_invalid(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``triples`` into serializable rows and invalid rows with a ``reason`` column."""
    validated = triples.withColumn("reason", terms.serialization_error())
    reason = col("reason")
    return validated.filter(reason.isNull()).drop("reason"), validated.filter(
        reason.isNotNull()
    )


def _turtle_statements(triples: DataFrame, namespaces: Mapping[str, str]) -> DataFrame:
    def compact_iri(iri: Column) -> Column:
        prefixed_names = []
        for prefix, namespace in namespaces.items():
            local_name = substr(iri, lit(len(namespace) + 1))
            can_compact = iri.startswith(namespace) & terms.matches(
                local_name, _LOCAL_NAME
            )
            prefixed_names.append(
                when(can_compact, concat(lit(f"{prefix}:"), local_name))
            )
        return coalesce(*prefixed_names, terms.bracketed(iri))

    po_pairs = col("claims")

    def format_clause(po_pair: Column, index: Column) -> Column:
        repeats_predicate = get(po_pairs, index - 1)["p"] == po_pair["p"]
        return when(repeats_predicate, concat(lit(", "), po_pair["o"])).otherwise(
            concat_ws(" ", when(index > 0, ";"), po_pair["p"], po_pair["o"])
        )

    po_pair = struct(
        compact_iri(col("p")).alias("p"), terms.serialize_object(compact_iri).alias("o")
    )
    subject = terms.serialize_subject(compact_iri)
    text = concat_ws(" ", subject, transform(po_pairs, format_clause), lit("."))
    distinct_triples = materialize(
        triples.select("s", po_pair.alias("claim")).distinct(), "turtle-claims"
    )
    _validate_statement_sizes(distinct_triples)
    return (
        distinct_triples.groupBy("s")
        .agg(sort_array(collect_list("claim")).alias("claims"))
        .select("s", text.alias("statement_text"))
    )


def _validate_statement_sizes(distinct_triples: DataFrame) -> None:
    size = F.sum(octet_length("claim.p") + octet_length("claim.o") + _CLAIM_OVERHEAD)
    sizes = distinct_triples.groupBy("s").agg(size.alias("size"))
    if oversized := sizes.filter(col("size") > MAX_STATEMENT_BYTES).first():
        raise ValueError(
            f"{oversized.s} has too much for one Turtle statement; write N-Triples"
        )
