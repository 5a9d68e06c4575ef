"""Read and write the two class graphs: compounds' direct and alternative parent classes."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    length,
    lit,
    posexplode,
    split,
    substring,
    when,
    xxhash64,
)

from tripleloom.catalog.layout import encode_folder_name
from tripleloom.functions.identifiers import class_iri, mint_iri
from tripleloom.lookup.attempts import PARENTS
from tripleloom.operators.joins import spread_join
from tripleloom.sinks.text import write_lines, read_output_lines
from tripleloom.vocabulary import VOCABULARY, Vocabulary
from tripleloom.workspace import create_empty_table, materialize, run_in_parallel

GRAPH_NAMES = PARENTS

_LINE_END = "> ."


def explode_parent_classes(classifications: DataFrame) -> DataFrame:
    """Explode parent classes into rows with ``graph_name`` and ``class_id``, keeping duplicates."""
    direct, alternative = GRAPH_NAMES
    parents = concat(array(direct), coalesce(alternative, array()))
    return (
        classifications.select("*", posexplode(parents).alias("_place", "class_id"))
        .filter(col("class_id").isNotNull())
        .withColumn(
            "graph_name", when(col("_place") == 0, direct).otherwise(alternative)
        )
        .drop("_place", *PARENTS)
    )


def build_type_triples(df: DataFrame, vocabulary: Vocabulary = VOCABULARY) -> DataFrame:
    """Build an ``rdf:type`` triple from each ``cid`` and ``class_id``, keeping ``graph_name``."""
    return df.select(
        "graph_name",
        mint_iri(vocabulary.compound, col("cid")).alias("s"),
        lit(vocabulary.iri("rdf:type")).alias("p"),
        class_iri(col("class_id"), vocabulary).alias("o"),
    )


def write_graphs(
    answered: DataFrame, folder: str, vocabulary: Vocabulary = VOCABULARY
) -> None:
    """Overwrite both N-Triples graph directories under ``folder``.

    ``answered`` is a materialized table of CIDs and their parent classes. IDs from the dumps and
    the lookup service are written as is, without validation or escaping.
    """
    triples = build_type_triples(explode_parent_classes(answered), vocabulary)
    line = concat(lit("<"), concat_ws("> <", "s", "p", "o"), lit(_LINE_END))

    def write_graph(name: str) -> None:
        write_lines(
            triples.filter(col("graph_name") == name), line, f"{folder}/{name}.ttl"
        )

    run_in_parallel(
        answered.sparkSession, *[partial(write_graph, name) for name in GRAPH_NAMES]
    )


def read_graph_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the graphs in ``folder`` as ``graph_name`` and ``line_text``, one row per triple."""
    graphs = [
        read_output_lines(spark, f"{folder}/{name}.ttl", f"{_LINE_END}\n").select(
            lit(name).alias("graph_name"),
            concat("line_text", lit(_LINE_END)).alias("line_text"),
        )
        for name in GRAPH_NAMES
    ]
    return reduce(DataFrame.union, graphs)


def read_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the graphs in ``folder`` into ``graph_name``, ``s``, ``p`` and ``o`` columns."""
    stripped_line = substring("line_text", 2, length("line_text") - 1 - len(_LINE_END))
    terms = split(stripped_line, "> <", 3)
    return read_graph_lines(spark, folder).select(
        "graph_name",
        *[get(terms, index).alias(name) for index, name in enumerate("spo")],
    )


def compute_graph_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count ``n_triples`` and distinct ``n_subjects`` per graph in ``folder``, even if empty."""
    graph_names = spark.range(1).select(
        explode(lit(list(GRAPH_NAMES))).alias("graph_name")
    )
    return (
        read_graphs(spark, folder)
        .unionByName(graph_names, allowMissingColumns=True)
        .groupBy("graph_name")
        .agg(count("s").alias("n_triples"), count_distinct("s").alias("n_subjects"))
    )


def publish_releases(
    mentions: DataFrame,
    links: DataFrame,
    classifications: DataFrame,
    folder: str,
    vocabulary: Vocabulary = VOCABULARY,
) -> DataFrame:
    """Write both graphs for each mention release to ``<folder>/<release>``.

    All releases use the same ``classifications``. Returns the ``release_name``, ``graph_name`` and
    ``line_text`` read back from the output.
    """
    spark = mentions.sparkSession
    mentioned = materialize(
        mentions.select("release_name", "compound").distinct(), "mentioned"
    )
    pairs = spread_join(links, mentioned, "compound").select(
        "release_name", "cid", "inchikey"
    )
    classified_pairs = spread_join(pairs.distinct(), classifications, "inchikey")
    # Release names can be arbitrary strings, so partition by their hash. Both graph writes for a
    # release read that partition.
    partitioned = classified_pairs.withColumn("release_hash", xxhash64("release_name"))
    partitioned = materialize(
        partitioned, "answered-pairs", partition_by=["release_hash"]
    )

    def publish(release: str) -> DataFrame:
        output_dir = f"{folder}/{encode_folder_name(release)}"
        partition_df = partitioned.filter(col("release_hash") == xxhash64(lit(release)))
        write_graphs(
            partition_df.filter(col("release_name") == release), output_dir, vocabulary
        )
        return read_graph_lines(spark, output_dir).select(
            lit(release).alias("release_name"), "*"
        )

    releases = [
        row.release_name
        for row in mentioned.select("release_name").distinct().collect()
    ]
    output_dfs = run_in_parallel(
        spark, *[partial(publish, release) for release in releases]
    )
    empty_df = create_empty_table(
        spark, "release_name string, graph_name string, line_text string"
    )
    return reduce(DataFrame.union, output_dfs, empty_df)
