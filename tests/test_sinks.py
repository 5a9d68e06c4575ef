"""The RDF writers and the committed tables. Unwritable rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    assert_rows,
    iri,
    read_output_lines,
    collect_rows,
    count_scanned_rows,
    table,
)
from tripleloom.functions.terms import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleloom.sinks import rdf
from tripleloom.sinks.commits import CommitLog, KeyedTable
from tripleloom.sinks.rdf import write_ntriples, write_turtle
from tripleloom.sources.ntriples import read_ntriples
from tripleloom.sources.turtle import read_turtle
from tripleloom.vocabulary import VOCABULARY

KEY = iri("inchikey:K")
LINK = iri("sio:SIO_000011")
NAMESPACES = VOCABULARY.namespaces("inchikey", "compound", "sio", "xsd")
TEXTS = [
    "",
    'a "b" \\n\\',
    "line\r\nbreak.\n",
    "tab\t; , # 試験 🧪 ",
    "\\u0041",
    "x" * 50_000,
]

WRITABLE = [
    (KEY, LINK, iri("compound:CID1"), "iri", None, None),
    (KEY, LINK, iri("compound:with.dot"), "iri", None, None),
    (KEY, "p", "7", "literal", iri("xsd:int"), None),
    ("_:b", "p", "_:c", "bnode", None, None),
    *[(f"s{i}", "p", text, "literal", None, "en-GB") for i, text in enumerate(TEXTS)],
]
UNWRITABLE = [
    ("with space", "p", "o", "iri", None, None),
    ("_:with-dash", "p", "o", "iri", None, None),
    ("s", "", "o", "iri", None, None),
    ("s", "p", "o\n", "iri", None, None),
    ("s", "p", "no blank node", "bnode", None, None),
    ("s", "p", "o", "other", None, None),
    ("s", "p", "o", "literal", None, "en_GB"),
    ("s", "p", "o", "literal", "<type>", None),
    ("s", "p", None, "literal", None, None),
]


def test_ntriples_round_trip_and_overwrite_existing_output(spark, tmp_path):
    output_path = f"{tmp_path}/out"
    quarantine_path = f"{tmp_path}/quarantine"
    write_ntriples(
        table(spark, TRIPLE_SCHEMA, [("old", "p", "o", "iri")]),
        output_path,
        quarantine_path,
    )
    write_ntriples(
        table(spark, TRIPLE_SCHEMA, WRITABLE + UNWRITABLE), output_path, quarantine_path
    )
    assert_rows(
        read_ntriples(spark, [output_path]).triples.select(*TRIPLE_COLUMNS), WRITABLE
    )
    assert_rows(
        spark.read.parquet(quarantine_path)
        .filter("reason != ''")
        .select(*TRIPLE_COLUMNS),
        UNWRITABLE,
    )


def test_language_tag_overrides_datatype_and_non_literals_ignore_both(spark, tmp_path):
    rows = [
        ("s", "p", "text", "literal", "bad type", "en"),
        ("s", "p", "o", "iri", "bad type", "?"),
    ]
    write_ntriples(
        table(spark, TRIPLE_SCHEMA, rows), f"{tmp_path}/out", f"{tmp_path}/quarantine"
    )
    assert read_output_lines(tmp_path / "out") == [
        '<s> <p> "text"@en .',
        "<s> <p> <o> .",
    ]


def test_turtle_output_is_compact_and_each_file_is_self_contained(spark, tmp_path):
    triples = table(spark, TRIPLE_SCHEMA, WRITABLE * 2 + UNWRITABLE)
    statements = write_turtle(
        triples, f"{tmp_path}/out", f"{tmp_path}/quarantine", NAMESPACES
    )
    assert dict(collect_rows(statements))[KEY] == (
        'inchikey:K <p> "7"^^xsd:int ; '
        f'sio:SIO_000011 <{iri("compound:with.dot")}> , compound:CID1 .'
    )
    assert_rows(
        read_turtle(spark, [f"{tmp_path}/out"]).triples.select(*TRIPLE_COLUMNS),
        WRITABLE,
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(UNWRITABLE)


def test_writes_one_statement_per_subject_regardless_of_row_count(spark, tmp_path):
    triples = spark.range(5_000_001).selectExpr(
        "'s'", "'p'", "string(id % 4)", "'iri'", "string(NULL)", "string(NULL)"
    )
    statements = write_turtle(
        triples.toDF(*TRIPLE_COLUMNS), f"{tmp_path}/out", f"{tmp_path}/bad", {}
    )
    assert_rows(statements, [("s", "<s> <p> <0> , <1> , <2> , <3> .")])


def test_oversized_statement_raises_before_writing_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rdf, "MAX_STATEMENT_BYTES", 40_000)
    with pytest.raises(ValueError, match="s5 has too much"):
        write_turtle(
            table(spark, TRIPLE_SCHEMA, WRITABLE),
            f"{tmp_path}/out",
            f"{tmp_path}/q",
            {},
        )
    assert not (tmp_path / "out").exists()


def test_failed_commit_is_not_recorded(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with commit_log.commit("first") as first_commit:
        pass
    with pytest.raises(OSError), commit_log.commit("second"):
        raise OSError("made up for the test")
    assert commit_log.commits() == [first_commit]
    assert commit_log.next_version() == 1


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key string, value int", ["key"], compact_after=2
        )

    def create_changes_df(*records: tuple):
        return table(spark, "key string, value int, _deleted boolean", records)

    open_table().merge(
        create_changes_df(("a", 1, False), ("b", 1, False), ("c", 1, False)), version=0
    )
    open_table().merge(create_changes_df(("a", 2, False), ("b", None, True)), version=1)
    open_table().merge(create_changes_df(("a", -1, False)), version=1)
    assert_rows(open_table().read(), [("a", 2), ("c", 1)])

    failing_df = create_changes_df(("c", 9, False)).withColumn(
        "value", raise_error("made up").cast("int")
    )
    with pytest.raises(Exception, match="made up"):
        open_table().merge(failing_df)
    open_table().merge(create_changes_df(("d", 3, False)))
    open_table().merge(create_changes_df(("b", 4, False), ("d", None, True)))
    assert_rows(open_table().read(), [("a", 2), ("b", 4), ("c", 1)])
    assert_rows(
        open_table().read(matching=create_changes_df(("b",), ("d",)).select("key")),
        [("b", 4)],
    )


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], compact_after=3
    )
    keyed_table.merge(spark.range(0, 2_000_000, 1, 2).withColumn("value", lit(0)))
    (large_commit,) = tmp_path.glob("*-changes-*")
    for value in range(1, 10):
        keyed_table.merge(spark.range(7, 8, 1, 1).withColumn("value", lit(value)))

    assert_rows(keyed_table.read(matching=spark.range(7, 9)), [(7, 9), (8, 0)])
    assert (
        count_scanned_rows(spark, lambda: keyed_table.read(matching=spark.range(7, 8)))
        < 100_000
    )
    assert large_commit.exists()
    assert len(list(tmp_path.glob("0*"))) == len(list(tmp_path.glob("commits/0*"))) == 5


def test_commits_from_previous_runs_never_expire(spark, tmp_path):
    for i in range(4):
        KeyedTable(spark, str(tmp_path), "id long", ["id"], compact_after=1).merge(
            spark.range(i)
        )
    assert len(list(tmp_path.glob("*-changes-*"))) == 4
