"""Query tests on small synthetic tables with hand-computed results, one case per query rule."""

from __future__ import annotations

import hashlib

import pytest

from tests.support import (
    answer,
    assert_rows,
    timestamp_at,
    make_attempt_row,
    iri,
    make_line_rows,
    write_tables,
)
from tripleloom.cli import discover_queries

LINK, CITES, DISCUSSES = map(iri, ["sio:SIO_000011", "cito:cites", "cito:discusses"])
TYPE, DATE, TITLE, TOPIC = map(
    iri, ["rdf:type", "dct:date", "dct:title", "fabio:hasSubjectTerm"]
)
KEYS = "/rdf/chem/inchikey"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on the given rows. All other tables are empty."""
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_classification_tables(
    *classifications: tuple[str, ...]
) -> dict[str, list[tuple]]:
    """Build a key link and lookup attempt per (compound, direct parent, *alternative parents)."""
    return {
        "key_triples": [
            (f"K{i}", LINK, record[0], "iri")
            for i, record in enumerate(classifications)
        ],
        "lookup_attempts": [
            make_attempt_row(i, f"K{i}", 0, 200, answer(*record[1:]))
            for i, record in enumerate(classifications)
        ],
    }


def mentioned(**compounds_by_publication: str) -> list[tuple]:
    """Build two copies of each mention row, treating each character as a compound ID."""
    pairs = [
        (name, compound)
        for name, compounds in compounds_by_publication.items()
        for compound in compounds
    ]
    return [(s, DISCUSSES, o, "iri", None, None, "r1") for s, o in pairs * 2]


def release(path: str, seconds: int = 0) -> tuple:
    return f"/rdf/{path}", True, None, timestamp_at(seconds)


def dumps(name: str, **files: str) -> list[tuple]:
    """Build line rows for a manifest and its key files, expanding ``is`` to the link predicate."""
    dump_urls = ", ".join(f"<ftp://x/pc_inchikey2compound_{file}.gz>" for file in files)
    manifest = f"<{iri('dataset:inchikey')}> <{iri('void:dataDump')}> {dump_urls} ."
    texts = {
        f"{KEYS}/{name}/pc_inchikey2compound_{file}": text.replace(
            " is ", f" <{LINK}> "
        )
        for file, text in files.items()
    }
    return make_line_rows({f"/rdf/chem/void/{name}/void.ttl": manifest, **texts})


def test_stale_outputs_checks_only_last_completed_run_of_latest_release(run):
    v9_path = "/rdf/c/in/v9"
    v8_path = "/rdf/c/in/v8"
    v10_path = "/rdf/c/in/v10"
    entries = [release("c/in/v8"), release("c/in/v9", 1), release("c/in/v10", 2)] * 2
    entries += [release("c/out/a"), release("c/out/b"), release("c/idle/a")]
    runs = [
        (1, "c", "out", "b", None, timestamp_at(0), timestamp_at(9), [v8_path]),
        (
            2,
            "c",
            "out",
            "b",
            None,
            timestamp_at(0),
            timestamp_at(9),
            [v9_path, v9_path, v10_path, None, f"{v8_path}/"],
        ),
        (3, "c", "out", "b", None, timestamp_at(0), timestamp_at(8), [v8_path]),
        (4, "c", "out", "b", None, timestamp_at(10), None, [v8_path]),
        (5, "c", "out", "a", None, timestamp_at(0), timestamp_at(20), [v8_path]),
        (6, "c", "idle", "a", None, timestamp_at(0), timestamp_at(1), None),
    ]
    result = run("stale_outputs", store_entries=entries, build_runs=runs)
    assert_rows(result, [(2, v9_path, "c", "out", "b", v10_path)])


def test_manifest_audit_reports_ok_empty_missing_and_unlisted_files(run):
    prefix = f"{KEYS}/v1/pc_inchikey2compound_"
    sizes = {
        f"{prefix}a": 5,
        f"{prefix}b": 0,
        f"{prefix}c": None,
        f"{prefix}D": 1,
        f"{KEYS}/v2/x": 2,
    }
    entries = [
        (path, size is None, size, timestamp_at(0)) for path, size in sizes.items()
    ] * 2
    entries += [
        release("chem/void/v1"),
        release("chem/void/v2"),
        (f"{prefix}c/x", False, 1, timestamp_at(0)),
    ]
    lines = dumps("v1", **dict.fromkeys(["a", "a.gz", "b", "c", "d"], ""))
    assert_rows(
        run("audit_manifest", store_entries=entries, turtle_lines=lines),
        [
            (f"{prefix}a", "v1", "ok", 5),
            (f"{prefix}b", "v1", "empty", 0),
            (f"{prefix}c", "v1", "ok", None),
            (f"{prefix}d", "v1", "missing", None),
            (f"{prefix}D", "v1", "unlisted", 1),
            (f"{KEYS}/v2/x", "v2", "unlisted", 2),
        ],
    )


def test_key_dump_audit_reports_counts_per_file(run):
    legacy_link = f"<K3> <{iri('sio:is-attribute-of')}> <c> ."
    lines = dumps(
        "v1",
        a="<K1> is <c>, <c>, <d> .\nbroken .",
        b=f"<K1> is <c> .\n{legacy_link}",
        c="",
    )
    result = run(
        "audit_key_dumps", store_entries=[release("chem/void/v1")], turtle_lines=lines
    )
    counts = {"a": (2, 1, 0, 1), "b": (1, 0, 1, 0), "c": (0, 0, 0, 0)}
    assert_rows(
        result,
        [
            (f"{KEYS}/v1/pc_inchikey2compound_{name}", "v1", *counts[name])
            for name in counts
        ],
    )


def test_key_diff_ignores_moved_links_and_older_releases(run):
    lines = dumps("v8", a="<X> is <ancient> .")
    lines += dumps("v9", a="<A> is <same>, <gone>, <changed> .")
    moved_links = "<A> is <same>, <changed> ."
    lines += dumps("v10", a="<B> is <changed>, <new> .\n<B> is <same>", b=moved_links)
    entries = [release(f"chem/void/v{version}", version) for version in (8, 9, 10)]
    assert_rows(
        run("key_release_diff", store_entries=entries, turtle_lines=lines),
        [
            ("gone", "removed", ["A"], []),
            ("new", "added", [], ["B"]),
            ("changed", "rekeyed", ["A"], ["A", "B"]),
        ],
    )


def test_mention_diff_compares_consecutive_releases_ordered_by_name(run):
    untagged, tagged = (("s", "p", "o", "literal", None, tag) for tag in (None, "en"))
    triples = [
        (*untagged, "r1"),
        (*untagged, "r10", timestamp_at(5)),
        (*tagged, "r10"),
        (*tagged, "r2"),
    ] * 2
    assert_rows(
        run("mention_release_diff", mention_triples=triples),
        [("r10", "r1", "added", *tagged), ("r2", "r10", "removed", *untagged)],
    )


def test_skeleton_fallback_counts_stereoisomers_once_and_breaks_ties_by_lowest_class_id(
    run,
):
    classes = {"S-1": "B", "S-2": "A", "S": "B", "S-3": None, "T-1": "D", "T-2": "C"}
    lookup_keys = [*classes, "S-2"]
    attempt_rows = [
        make_attempt_row(i, key, i, 200, answer(classes[key]))
        for i, key in enumerate(lookup_keys)
    ]
    links = [
        (key, LINK, compound, "iri")
        for key in ("S-1", "S-3", "T-9", "s-1", "U-1")
        for compound in "xy"
    ]
    assert_rows(
        run("skeleton_fallback", key_triples=links, lookup_attempts=attempt_rows),
        [("S-3", "B", 2, 3), ("T-9", "C", 1, 2)],
    )


def test_most_specific_classes_drops_ancestors_but_keeps_cycle_members(run):
    parent_by_class = {"leaf": "middle", "middle": "root", "x": "y", "y": "x"}
    terms = [(name, None, [parent], False) for name, parent in parent_by_class.items()]
    tables = make_classification_tables(
        ("a", "root", "unknown"), ("a", None, "leaf"), ("b", "x", "y")
    )
    assert_rows(
        run("most_specific_classes", class_terms=terms, **tables),
        [
            ("a", "leaf", False),
            ("a", "unknown", False),
            ("b", "x", True),
            ("b", "y", False),
        ],
    )


def test_replacement_chains_resolve_to_current_class_or_null(run):
    replacements = {
        "old": "older",
        "older": "now",
        "loop": "loop",
        "lost": "unknown",
        "end": None,
    }
    terms = [
        (name, None, None, True, successor) for name, successor in replacements.items()
    ]
    terms += [("now", None, None, False, "old")]
    tables = make_classification_tables(
        ("a", "old", "now", "loop"), ("b", "older", "lost", "end")
    )
    assert_rows(
        run("replace_obsolete_classes", class_terms=terms, **tables),
        [("a", "old", "now", 2, True), ("b", "older", "now", 1, False)]
        + [
            (*pair, None, None, False)
            for pair in (("a", "loop"), ("b", "lost"), ("b", "end"))
        ],
    )


def test_ontology_audit_reports_each_defect_type(run):
    terms = [
        ("sound", "root", [None], False),
        ("orphan", "twin", ["unknown"], False),
        ("child", "twin", ["dead"], False),
        ("dead", None, ["sound"], True),
        ("x", "x", ["y"], False),
        ("y", "y", ["x", "sound"], False),
    ]
    assert_rows(
        run("audit_ontology", class_terms=terms),
        [
            ("orphan", "unknown_parent"),
            ("child", "obsolete_parent"),
            ("x", "cycle"),
            ("y", "cycle"),
        ]
        + [("orphan", "shared_name"), ("child", "shared_name")]
        + [("dead", "unnamed"), ("dead", "no_successor")],
    )


def test_uncited_reviews_keep_compounds_without_a_key(run):
    reviews = [
        (name, TYPE, iri("fabio:ReviewArticle"), "iri") for name in ("fresh", "cited")
    ]
    citations = [("x", CITES, "cited", "iri"), ("x", CITES, "fresh", "literal")]
    result = run(
        "join_optional_pattern",
        mention_triples=mentioned(fresh="ab", cited="a", article="a"),
        reference_triples=reviews + citations,
        **make_classification_tables(("a",), ("a",)),
    )
    expected = [("fresh", "a", "K0"), ("fresh", "a", "K1"), ("fresh", "b", None)]
    assert_rows(result.select("review", "compound", "key_iri"), expected)


def test_retry_yield_excludes_repeat_lookups_of_resolved_keys(run):
    attempt_rows = [
        make_attempt_row(1, "a", 0, 200, "{}"),
        make_attempt_row(2, "a", 1, 404),
        make_attempt_row(3, "c", 0),
    ]
    attempt_rows += [
        make_attempt_row(4, "b", 0),
        make_attempt_row(5, "b", 1, 404),
        make_attempt_row(6, "d", 0),
        make_attempt_row(7, "d", 1),
    ]
    result = run("retry_yield", lookup_attempts=attempt_rows * 2)
    assert_rows(result, [(1, 4, 1, 0, 3, 0.25), (2, 2, 0, 1, 1, 0.5)])


def test_ontology_export_omits_unset_properties(run):
    terms = [
        ("CHEMONTID:1", 'a "b"', ["P", "P", None], True, "R"),
        ("bare", None, None, False),
    ]
    class_iri = iri("obo:CHEMONTID_1")
    owl_class = f"<{iri('owl:Class')}>"
    expected_triples = [
        ("bare", "rdf:type", owl_class),
        (class_iri, "rdf:type", owl_class),
        (class_iri, "rdfs:label", r'"a \"b\""'),
        (class_iri, "rdfs:subClassOf", "<P>"),
        (class_iri, "owl:deprecated", f'"true"^^<{iri("xsd:boolean")}>'),
        (class_iri, "dct:isReplacedBy", "<R>"),
    ]
    result = run("export_ontology", class_terms=terms)
    assert_rows(result, [(f"<{s}> <{iri(p)}> {o} .",) for s, p, o in expected_triples])


def test_rejected_build_preserves_last_published_graphs(run):
    def make_manifest(*files: str) -> str:
        dump_clauses = "".join(
            f"; <../void/dataDump> <pc_inchikey2compound_{name}> " for name in files
        )
        return f"BASE <{iri('dataset:')}>\n<inchikey> <size> 3 {dump_clauses}."

    manifests = [
        make_manifest("a")[:-1],
        make_manifest("a", "a.gz"),
        make_manifest(),
        make_manifest("a", "x"),
        make_manifest("b"),
    ]
    paths = [f"/inbox/manifests/day{i}/v1/void.ttl" for i in range(len(manifests))]
    entries = [
        (f"{KEYS}/v1/pc_inchikey2compound_{name}", False, 1, timestamp_at(0))
        for name in "ab"
    ]
    result = run(
        "publish_checked_builds",
        inbox_lines=make_line_rows(
            {**dict(zip(paths, manifests)), "/inbox/manifests/v1/void.ttl": ""}
        ),
        store_entries=[release("lit/PMID_CID/r"), *entries],
        mention_lines=make_line_rows(
            {"/rdf/lit/PMID_CID/r/pmid_cid.ttl/0": "<s> <p> <c> .\nbroken"}
        ),
        turtle_lines=dumps(
            "v1", a="<K0> is <c> .\nbroken", b="<K0> is <unmentioned> ."
        ),
        **make_classification_tables(("c", "A", "B", "B")),
    )
    assert_rows(
        result,
        [
            (paths[0], "broken_manifest", 0, None, 0, 0),
            (paths[1], "published", 1, paths[1], 1, 2),
            (paths[2], "no_key_files", 0, paths[1], 1, 2),
            (paths[3], "missing_file", 2, paths[1], 1, 2),
            (paths[4], "empty_graphs", 1, paths[1], 1, 2),
        ],
    )


def test_partner_merge_maps_iris_and_scopes_blank_nodes_per_file(run):
    header = "PREFIX d: <https://data.example.net/>\nPREFIX doc: <https://data.example.net/doc/>\n"
    texts = {
        "/inbox/partner/a": header
        + 'doc:1 d:p "1"^^d:t , "01"^^d:t . _:b d:p _:b , _:b . no .',
        "/inbox/partner/b": header
        + '_:b d:p _:b . doc:1 <HTTPS://data.example.net/p> "x" .',
        "/inbox/other": header + "d:s d:p d:o .",
    }
    predicate = "http://example.org/p"
    datatype = "http://example.org/t"
    existing_triples = [
        (iri("reference:1"), predicate, "1", "literal", datatype),
        ("_:b", predicate, "_:b", "bnode"),
    ]
    result = run(
        "merge_partner_graph",
        inbox_lines=make_line_rows(texts),
        key_triples=existing_triples * 2,
    )
    assert_rows(
        result, [(predicate, 2, 4, 5, 4), ("HTTPS://data.example.net/p", 0, 1, 1, 1)]
    )


def test_ontology_edition_updates_inferred_classes_idempotently(spark, tmp_path):
    a, b, c, d = (f"CHEMONTID:{name}" for name in "abcd")
    edition = f"""PREFIX : <{iri("obo:CHEMONTID_")}> PREFIX is: <{iri("rdfs:subClassOf")}>
        :a is: :c , <foreign> , "text" , [ is: :b ] . <foreign> is: :b .
        :c is: :d . :d is: :c . :a is: :b :broken ."""
    data_dir = write_tables(
        tmp_path,
        inbox_lines=make_line_rows({"/inbox/ontology/classes.ttl": edition}),
        class_terms=[(a, None, [b], False)],
        **make_classification_tables(
            ("moved", a), ("member", a, b), ("unmoved", b, "unknown")
        ),
    )
    adopt_edition = discover_queries()["adopt_ontology_edition"]
    result = adopt_edition(spark, data_dir, f"{tmp_path}/out")
    assert_rows(result, [("moved", [c, d], [b]), ("member", [c, d], [])])
    assert adopt_edition(spark, data_dir, f"{tmp_path}/out").isEmpty()
