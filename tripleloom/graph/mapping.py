"""Map table rows to RDF triples."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    struct,
)

from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.vocabulary import VOCABULARY, Vocabulary


class PropertyMapping(NamedTuple):
    """A mapping from an array column to a predicate. Predicate and datatype are prefixed names."""

    predicate: str
    values: Column
    kind: str = "literal"
    datatype: str | None = None

    @classmethod
    def one(
        cls,
        predicate: str,
        value: Column | str,
        kind: str = "literal",
        datatype: str | None = None,
    ) -> PropertyMapping:
        """Create a mapping from a scalar column instead of an array of ``values``."""
        return cls(predicate, array(value), kind, datatype)


def rows_to_triples(
    df: DataFrame,
    subject: Column,
    *properties: PropertyMapping,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Emit one triple per distinct, non-null property value in each row, without a shuffle."""

    def to_struct(mapping: PropertyMapping) -> Column:
        datatype = mapping.datatype and vocabulary.iri(mapping.datatype)
        return struct(
            lit(vocabulary.iri(mapping.predicate)).alias("p"),
            array_distinct(mapping.values.cast("array<string>")).alias("values"),
            lit(mapping.kind).alias("o_kind"),
            lit(datatype).cast("string").alias("o_datatype"),
        )

    return (
        df.select(subject.alias("s"), inline(array(*map(to_struct, properties))))
        .withColumn("o", explode("values"))
        .filter(col("o").isNotNull())
        .withColumn("o_lang", lit(None).cast("string"))
        .select(*TRIPLE_COLUMNS)
    )
