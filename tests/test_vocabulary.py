"""Tests that jobs produce equivalent results with the public and default namespaces."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pyarrow.parquet as pq

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    answer,
    create_arrow_table,
    assert_rows,
    make_attempt_row,
    iri,
    write_tables,
)
from tripleloom import cli
from tripleloom.streaming.replies import ClassTriplePublisher
from tripleloom.vocabulary import PUBLIC_VOCABULARY

public_iri = PUBLIC_VOCABULARY.iri
LINK = (
    public_iri("inchikey:K"),
    public_iri("sio:SIO_000011"),
    public_iri("compound:CID5"),
    "iri",
)
LOOKUP_ATTEMPT = make_attempt_row(1, "K", 0, 200, answer("CHEMONTID:9"))
# These queries parse the full Turtle grammar, and most have no input in the edge-case tables.
EXCLUDED_QUERY_PREFIXES = ("adopt_", "merge_", "publish_", "scan_full_")


def in_public_namespaces(value):
    if isinstance(value, str):
        for prefix, namespace in asdict(PUBLIC_VOCABULARY).items():
            value = value.replace(iri(f"{prefix}:"), namespace)
    return value


def test_query_row_counts_match_across_vocabularies(spark, odd_dir, tmp_path):
    tables = {
        name: [tuple(map(in_public_namespaces, record)) for record in records]
        for name, records in generate_edge_case_tables(seed=2).items()
    }
    public_dir = write_tables(tmp_path, **tables)
    queries = {
        name: query
        for name, query in cli.discover_queries().items()
        if "vocabulary" in inspect.signature(query).parameters
        and not name.startswith(EXCLUDED_QUERY_PREFIXES)
    }

    def has_count_mismatch(query) -> bool:
        public_result = query(spark, public_dir, vocabulary=PUBLIC_VOCABULARY)
        return public_result.count() != query(spark, odd_dir).count()

    with ThreadPoolExecutor(6) as pool:
        assert not [
            name
            for name, mismatch in zip(
                queries, pool.map(has_count_mismatch, queries.values())
            )
            if mismatch
        ]


def test_cli_classifies_compounds_with_public_namespaces(spark, tmp_path):
    mention = "s", "p", LINK[2], "iri", None, None, "r1"
    write_tables(
        tmp_path,
        key_triples=[LINK],
        mention_triples=[mention],
        lookup_attempts=[LOOKUP_ATTEMPT],
    )
    path_args = "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"
    cli.main(["query", "classify_compounds", *path_args, "--public-namespaces"])
    result = spark.read.parquet(f"{tmp_path}/out/result")
    assert_rows(result, [("CID5", "K", "ok", "CHEMONTID:9", [])])


def test_cli_streams_class_triples_with_public_namespaces(spark, tmp_path):
    for name, record in (("key_triples", LINK), ("lookup_attempts", LOOKUP_ATTEMPT)):
        pq.write_to_dataset(
            create_arrow_table(name, [record]), tmp_path / f"{name}.parquet"
        )
    path_args = "--data-dir", str(tmp_path), "--output", f"{tmp_path}/out"
    cli.main(["follow", "classes", *path_args, "--public-namespaces"])
    assert_rows(
        ClassTriplePublisher(spark, f"{tmp_path}/out").read(),
        [
            (
                "direct_parent",
                LINK[2],
                public_iri("rdf:type"),
                public_iri("obo:CHEMONTID_9"),
            )
        ],
    )
