"""The N-Triples and line-oriented Turtle readers. Broken statements are made up for the test."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import lit, substring_index

from tests.support import (
    AS_IF_LARGE,
    assert_matches_sql,
    assert_rows,
    duckdb_over,
    iri,
    make_line_rows,
    create_lines_df,
    collect_rows,
    settings,
    write_files,
    write_tables,
)
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.sources import sql
from tripleloom.sources.ntriples import parse_ntriples, read_ntriples
from tripleloom.sources.tables import read_table
from tripleloom.sources.text import read_lines
from tripleloom.sources.turtle import parse_turtle, read_turtle

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}

# Maps each input line to its expected object, kind, datatype and language.
NTRIPLES = {
    "<s> <p> <o> .": ("o", "iri", None, None),
    "\t<s><p><a#b.c>.\r": ("a#b.c", "iri", None, None),
    "<s> <p> _:b_1. # note": ("_:b_1", "bnode", None, None),
    '<s> <p> "" .': ("", "literal", None, None),
    '<s> <p> " <o> . # é  "@en-GB .': (" <o> . # é  ", "literal", None, "en-GB"),
    '<s> <p> "1"^^<int> .': ("1", "literal", "int", None),
    r'<s> <p> "a\\n\n\"é\U0001F9EA﻿$1" .': ('a\\n\n"é🧪﻿$1', "literal", None, None),
    '<s> <p> "'
    + r"long \t" * 20_000
    + '" .': ("long \t" * 20_000, "literal", None, None),
}
BROKEN_NTRIPLES = [
    "<s> <p> <o>",
    "<s> <p> <o> <graph> .",
    "<s> <p> <o> . extra",
    "<s> _:p <o> .",
    '"s" <p> <o> .',
    "<s> <p> <with space> .",
    "<s> <p> <> .",
    '<s> <p> "cut off',
    r'<s> <p> "bad \x" .',
    r'<s> <p> "half \uD83E" .',
    r'<s> <p> "beyond \U00110000" .',
    '<s> <p> "tag" @en .',
]

TURTLE = """\
@prefix : <one/> .
@prefix x: <x/> .
:s x:p :a ,
# a comment inside a statement.
    :b ; a x:T ;
    x:q "a, b; c. #d"@en , "1"^^x:int ; .
@prefix : <two/> .\r
_:n <p> :a.
:lost x:p :dot
:takes x:p :along .
:s unbound:p :o .
:s x:p :last .
:cut x:p"""


def test_ntriples_parses_terms_and_reports_malformed_lines(spark):
    text = "\n".join([*BROKEN_NTRIPLES, "", " # comment", "\r", *NTRIPLES, *NTRIPLES])
    parsed = parse_ntriples(create_lines_df(spark, {"f": text}))
    assert_rows(
        parsed.triples,
        [("f", "s", "p", *expected) for expected in NTRIPLES.values()] * 2,
    )
    assert_rows(
        parsed.broken.filter("reason != ''").drop("reason"),
        [
            ("f", line_no, line_no, line)
            for line_no, line in enumerate(BROKEN_NTRIPLES, 1)
        ],
    )


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    text = "".join(f"line {line_no} with\ra return\n" for line_no in range(1, 301))
    write_files(
        tmp_path, {"a b+[1]%.txt": text, "deeper/c.txt": "line 1 with\ra return"}
    )
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress(text.encode()))
    with settings(spark, SMALL_SPLIT_CONF):
        lines = read_lines(spark, [str(tmp_path)])
    line_counts = {"a b+[1]%.txt": 300, "c.txt": 1, "d.txt.gz": 300}
    assert_rows(
        lines.select(substring_index("file_path", "/", -1), "line_no", "line_text"),
        [
            (name, line_no, f"line {line_no} with\ra return")
            for name in line_counts
            for line_no in range(1, line_counts[name] + 1)
        ],
    )


def test_malformed_lines_in_split_file_are_quarantined_with_line_numbers(
    spark, tmp_path
):
    lines = [
        "broken" if line_no % 50 == 0 else f"<s> <p> <o{line_no}> ."
        for line_no in range(1, 201)
    ]
    write_files(tmp_path, {"in/part-0": "\n".join(lines)})
    with settings(spark, SMALL_SPLIT_CONF):
        triples = read_ntriples(spark, [f"{tmp_path}/in"]).quarantined(
            f"{tmp_path}/quarantine"
        )
    assert triples.count() == 196
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows(quarantine.select("first_line"), [(50,), (100,), (150,), (200,)])


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_turtle_parsing_is_independent_of_block_boundaries(spark, block_lines):
    texts = {"f": TURTLE, "no prefixes": ":s :p :o ."}
    parsed = parse_turtle(create_lines_df(spark, texts), block_lines=block_lines)
    assert_rows(
        parsed.triples.select(*TRIPLE_COLUMNS),
        [
            ("one/s", "x/p", "one/a", "iri", None, None),
            ("one/s", "x/p", "one/b", "iri", None, None),
            ("one/s", iri("rdf:type"), "x/T", "iri", None, None),
            ("one/s", "x/q", "a, b; c. #d", "literal", None, "en"),
            ("one/s", "x/q", "1", "literal", "x/int", None),
            ("_:n", "p", "two/a", "iri", None, None),
            ("two/s", "x/p", "two/last", "iri", None, None),
        ],
    )
    assert_rows(
        parsed.broken.select("file_path", "first_line", "last_line"),
        [("f", 9, 10), ("f", 11, 11), ("f", 13, 13), ("no prefixes", 1, 1)],
    )


def random_turtle(rng: random.Random) -> str:
    """Generate Turtle with random line breaks and occasional missing or extra tokens."""
    names = ["a:x", "b:y", ":z", "a:", "<i>", "a:x", "<i>", "c:rare"]
    objects = [*names, "_:n", '"t; u, v."', r'"\"q\\"@en', '"1"^^b:int']
    text = "@prefix a: <a/> .\n@prefix b: <b/> .\n@prefix : <e/> .\n"
    for i in range(60):
        tokens = [rng.choice(names)]
        for _ in range(rng.choice([1, 1, 2, 4])):
            tokens.append(rng.choice([*names, "a"]))
            for _ in range(rng.choice([1, 1, 2, 9])):
                tokens += [rng.choice(objects), ","]
            tokens[-1] = ";"
        tokens[-1:] = rng.choice([["."], [";", "."]])
        if rng.random() < 0.12:
            tokens = ["@prefix", rng.choice(["a:", "b:", "c:"]), f"<n{i}/>", "."]
        if rng.random() < 0.2:
            position = rng.randrange(len(tokens))
            tokens[position : position + 1] = rng.choice(
                [[], [tokens[position], rng.choice([*objects, ","])]]
            )
        text += "".join(
            token + rng.choice([" ", " ", "\t", "\n", "\n# c.\n"]) for token in tokens
        )
        text += "\n"
    return text


@pytest.mark.parametrize("block_lines", [2, 7, 1000])
def test_random_turtle_matches_reference_sql(spark, tmp_path, block_lines):
    rng = random.Random(block_lines)
    texts = {f"file-{i}": random_turtle(rng) for i in range(5)}
    data_dir = write_tables(tmp_path, turtle_lines=make_line_rows(texts))
    with settings(spark, AS_IF_LARGE):
        parsed = parse_turtle(
            read_table(spark, data_dir, "turtle_lines"), block_lines=block_lines
        )
    malformed = parsed.broken.drop("reason").withColumn("syntax", lit("turtle"))
    with duckdb_over(data_dir) as conn:
        assert assert_matches_sql(parsed.triples, conn, sql.TURTLE_TRIPLES) > 300
        assert (
            assert_matches_sql(malformed, conn, sql.MALFORMED_STATEMENT_LOCATIONS) > 30
        )


def test_turtle_reader_is_independent_of_split_size(spark, tmp_path):
    texts = {f"{i}.ttl": random_turtle(random.Random(i)) for i in range(2)}
    write_files(tmp_path, texts)
    expected = parse_turtle(create_lines_df(spark, texts))
    with settings(spark, SMALL_SPLIT_CONF | AS_IF_LARGE):
        actual = read_turtle(spark, [str(tmp_path)])
    for actual_df, expected_df in zip(actual, expected):
        normalized_df = actual_df.withColumn(
            "file_path", substring_index("file_path", "/", -1)
        )
        assert_rows(normalized_df, collect_rows(expected_df))


@pytest.mark.parametrize("read", [read_ntriples, read_turtle])
def test_readers_replace_invalid_utf8_bytes(spark, tmp_path, read):
    # The Latin-1 byte is synthetic test data.
    (tmp_path / "dump").write_bytes(b'<s> <p> "caf\xe9" .\n<s> <p> <o> .\n')
    assert_rows(read(spark, [str(tmp_path)]).triples.select("o"), [("caf�",), ("o",)])


def test_empty_path_list_returns_no_triples(spark):
    for parsed in (read_ntriples(spark, []), read_turtle(spark, [])):
        assert parsed.triples.isEmpty() and parsed.broken.isEmpty()
