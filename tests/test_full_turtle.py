"""The reader for the whole Turtle language. Broken statements are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.plain_turtle import Document
from tests.support import (
    assert_rows,
    counting_work,
    iri,
    make_line_rows,
    create_lines_df,
    collect_rows,
    table,
    write_tables,
)
from tripleloom.functions import iris
from tripleloom.functions.terms import TRIPLE_COLUMNS
from tripleloom.operators import ordered
from tripleloom.sources import queries
from tripleloom.sources.full_turtle import parse_full_turtle

FIRST, REST, NIL = (iri(f"rdf:{name}") for name in ("first", "rest", "nil"))

DOCUMENTS = {
    "/literals": """\
PREFIX : <x:>
:s :p 12, -1.5, 1e3, true ; :q 'it\\'s'@en, "1"^^:int . :t :p "same line" . # comment
:s :long \"\"\"first "line" .
# no comment ''' here
last\"\"\" , '''a\"\"\"b''' .""",
    "/nested": """\
@prefix : <x:> .
:s :p [ :q [ :r :deep ] ; :list ( 1 ( :a ) [ :k :v ] ) ] , () .
[ :only :inside ] .""",
    "/dir/relative": """\
<a> <#p> <../b> .
@base <http://host/one/two> .
@prefix r: <sub/> .
BASE <../three/>
<a> r:p\\-1 r:x.y .""",
    "/broken": """\
@prefix : <x:> .
:before :p :o .
:open :p [ :q :r
  .
:s unbound:p :o .
:s :p :o :extra .
:after :p :o .
:s :p \"\"\"never closed .
:swallowed :p :o .""",
}

# Examples from RFC 3986, section 5.4, resolved against the RFC's base URI.
IRI_RESOLUTION_CASES = {
    "g:h": "g:h",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "": "http://a/b/c/d;p?q",
    "..": "http://a/b/",
    "../../../g": "http://a/g",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
}


@pytest.fixture(scope="module")
def parsed(spark):
    """Parse in many small blocks and return triples by document and malformed statements."""
    result = parse_full_turtle(create_lines_df(spark, DOCUMENTS), blocks=9)
    triples = {path: [] for path in DOCUMENTS}
    for path, *triple in collect_rows(result.triples, "file_path", *TRIPLE_COLUMNS):
        triples[path].append(tuple(triple))
    return triples, collect_rows(result.broken, "file_path", "first_line", "last_line")


def test_parses_all_literal_forms(parsed):
    triples = parsed[0]["/literals"]
    assert sorted(
        (s, p, o, datatype, lang) for s, p, o, _, datatype, lang in triples
    ) == [
        ("x:s", "x:long", 'a"""b', None, None),
        ("x:s", "x:long", "first \"line\" .\n# no comment ''' here\nlast", None, None),
        ("x:s", "x:p", "-1.5", iri("xsd:decimal"), None),
        ("x:s", "x:p", "12", iri("xsd:integer"), None),
        ("x:s", "x:p", "1e3", iri("xsd:double"), None),
        ("x:s", "x:p", "true", iri("xsd:boolean"), None),
        ("x:s", "x:q", "1", "x:int", None),
        ("x:s", "x:q", "it's", None, "en"),
        ("x:t", "x:p", "same line", None, None),
    ]


def test_parses_nested_blank_nodes_and_collections(parsed):
    triples = parsed[0]["/nested"]

    def build_tree(node: str):
        if not node.startswith("_:"):
            return node
        properties = {p: build_tree(o) for s, p, o, *_ in triples if s == node}
        if FIRST not in properties:
            return properties
        return [
            properties[FIRST],
            *([] if properties[REST] == NIL else properties[REST]),
        ]

    nested = {"x:q": {"x:r": "x:deep"}, "x:list": ["1", ["x:a"], {"x:k": "x:v"}]}
    assert sorted(
        (build_tree(o) for s, _, o, *_ in triples if s == "x:s"), key=str
    ) == [NIL, nested]
    assert [build_tree(s) for s, p, *_ in triples if p == "x:only"] == [
        {"x:only": "x:inside"}
    ]
    assert len(triples) == 15


def test_relative_iris_resolve_against_current_base(parsed):
    assert sorted(triple[:3] for triple in parsed[0]["/dir/relative"]) == [
        ("file:///dir/a", "file:///dir/relative#p", "file:///b"),
        ("http://host/three/a", "http://host/one/sub/p-1", "http://host/one/sub/x.y"),
    ]


def test_parser_recovers_after_malformed_statement(parsed):
    triples, malformed = parsed
    assert sorted(s for s, *_ in triples["/broken"]) == ["x:after", "x:before"]
    assert sorted(malformed) == [
        ("/broken", *span) for span in ((3, 4), (5, 5), (6, 6), (8, 9))
    ]


def test_iri_resolution_follows_rfc_3986(spark):
    relative_df = table(
        spark, "iri string", [(reference,) for reference in IRI_RESOLUTION_CASES]
    )
    resolved_df = relative_df.select(
        "iri", iris.resolve(col("iri"), lit("http://a/b/c/d;p?q"))
    )
    assert_rows(resolved_df, IRI_RESOLUTION_CASES.items())


def assert_matches_reference_parser(spark, documents: dict[str, str]) -> None:
    """Compare triples (ignoring blank node labels) and malformed statement counts."""

    def strip_bnode_labels(
        path: str, s: str, p: str, o: str, kind: str, *rest
    ) -> tuple:
        return (
            path,
            "_" if s.startswith("_:") else s,
            p,
            "_" if kind == "bnode" else o,
            kind,
            *rest,
        )

    result = parse_full_turtle(create_lines_df(spark, documents), blocks=5)
    reference = {path: Document(path, text) for path, text in documents.items()}
    expected = Counter(
        strip_bnode_labels(path, *triple)
        for path in reference
        for triple in reference[path].triples
    )
    assert (
        Counter(strip_bnode_labels(*row) for row in collect_rows(result.triples))
        == expected
    )
    assert Counter(
        path for (path,) in collect_rows(result.broken, "file_path")
    ) == Counter({path: document.n_broken for path, document in reference.items()})


def test_ignores_line_breaks_between_tokens_and_isolates_syntax_errors(spark):
    tokens = [
        *"PREFIX e: <http://e/> base <http://b/c/> @prefix : <d/> . @base <../f/> .".split(),
        *"""e:s e:p "x" ^^ e:t , 'y' @en-GB , "z" ^^ <t> ; a [ :q ( 1 "w" @fr 2.5 ) ] .""".split(),
        *["<s>", ":p", '"""two\nlines ."""', "^^", ":", ",", "'''a\n'''", "@de", "."],
        *"PrEfIx e: <http://other/> _:b e:it\\'s true , -1e3 , [ ] .".split(),
    ]
    bad_tokens = [
        '"',
        "'",
        "<",
        "<a b. c>",
        '"""',
        "^^",
        "@en",
        "PREFIX",
        "BASE <x:/>",
        ".",
        ";",
        "]",
    ]
    bad_tokens += ["(", "\\", '"\\uD800"', '"a\rb"', "word", ", <x:>", "\x0c", "u:v"]
    rng = random.Random(7)
    documents = {"/one": " ".join(tokens), "/each": "\n".join(tokens)}
    for i in range(150):
        mutated = list(tokens)
        for _ in range(i % 3):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randrange(2)] = rng.sample(
                bad_tokens, rng.randrange(2)
            )
        separators = rng.choices(
            [" ", "\t", "\n", "\r\n", ' # """ .\n\n'], k=len(mutated)
        )
        documents[f"/{i}"] = "".join(
            token + sep for token, sep in zip(mutated, separators)
        )
    assert (
        Document("/", documents["/each"]).triples
        == Document("/", documents["/one"]).triples
    )
    assert Document("/", documents["/each"]).n_broken == 0
    assert_matches_reference_parser(spark, documents)


def test_only_long_statements_are_split_into_blocks(spark, monkeypatch):
    split_paths, original_scan = [], ordered.scan

    def scan_spy(df, *args, **kwargs):
        split_paths.extend(collect_rows(df.select("file_path").distinct()))
        return original_scan(df, *args, **kwargs)

    monkeypatch.setattr(ordered, "SHORT_GROUP_ROWS", 20)
    monkeypatch.setattr(ordered, "scan", scan_spy)
    objects = " ,\n".join(f'"{i}"\n^^\n<t> , [ <q> ( {i} ) ]' for i in range(30))
    assert_matches_reference_parser(
        spark, {"/long": f"<s> <p> {objects} .", "/short": "<s> <p> 1 ."}
    )
    assert split_paths == [("/long",)]


def test_tokens_are_read_in_few_passes(spark):
    statements = [
        "@prefix e: <x:> .",
        'e:s e:p "parted"\n@en .',
        *["e:s e:p 1 ; e:q 2 ."] * 1_000,
    ]
    with counting_work(spark) as metrics:
        result = parse_full_turtle(
            create_lines_df(spark, {"/a": "\n".join(statements)})
        )
        assert result.triples.count() == 2_001
    n_tokens = len(" ".join(statements).split())
    assert 0 < metrics["rows_read"] < 15 * n_tokens


def test_malformed_statement_span_includes_lines_without_complete_triples(spark):
    texts = [
        "<s> <p> 1 . <s>",
        None,
        "<p> u:unbound ;",
        "",
        "<q> 2 ;",
        ". <s> <p> 3 .",
        "<s>",
        "a",
    ]
    lines = [("/a", line_no, text) for line_no, text in enumerate(texts, 1)]
    lines += [
        (None, 1, "<s> <p> 4 ."),
        ("/b", None, "<s>"),
        ("/b", 1, "<p>"),
        ("/b", 2, "u:v ."),
    ]
    result = parse_full_turtle(table(spark, "inbox_lines", lines))
    assert_rows(result.triples.select("o"), [("1",), ("3",)])
    assert_rows(
        result.broken.select("file_path", "first_line", "last_line"),
        [("/a", 1, 6), ("/a", 7, 8), ("/b", 1, 2)],
    )


def test_sample_dumps_and_inbox_match_reference_parser(spark, duck):
    documents = duck.sql("""
        SELECT file_path, string_agg(line_text, chr(10) ORDER BY line_no)
        FROM (FROM inbox_lines UNION ALL FROM turtle_lines) GROUP BY 1
    """)
    assert_matches_reference_parser(spark, dict(documents.fetchall()))


def test_scan_quarantines_malformed_statements(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, turtle_lines=make_line_rows({"/a": "<s> <p> 1 .\n<s> <p> ."})
    )
    assert queries.scan_full_turtle(spark, data_dir, f"{tmp_path}/out").count() == 1
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "first_line"
    ) == [(2,)]
