"""End-to-end tests for the full build and incremental jobs on a small synthetic file store."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import (
    ScriptedClient,
    answer,
    assert_rows,
    make_attempt_row,
    iri,
    create_lines_df,
    read_output_lines,
    collect_rows,
    table,
    write_files,
    write_tables,
)
from tripleloom import __version__, cli
from tripleloom.catalog.inventory import build_inventory
from tripleloom.catalog.layout import Layout
from tripleloom.catalog.releases import NoReleaseError, list_latest_release_files
from tripleloom.catalog.store import FileStore
from tripleloom.classes.graphs import compute_graph_sizes
from tripleloom.lookup.cache import AnswerCache
from tripleloom.lookup.client import Reply
from tripleloom.lookup.fetch import Service
from tripleloom.plans.build import GraphBuild
from tripleloom.plans.extract import extract_pairs
from tripleloom.plans.load import TripleStore
from tripleloom.plans.queries import update_to_next_release
from tripleloom.plans.update import ClassGraphTable
from tripleloom.sinks.commits import KeyedTable
from tripleloom.sources.ntriples import read_ntriples

PREFIXES = "".join(
    f"@prefix {name}:\t<{iri(name + ':')}> .\n"
    for name in ("sio", "inchikey", "compound", "dataset", "void")
)
BUSY = Reply(503, "busy")
SCRIPTED_RESPONSES = {
    "SHARED": [BUSY] * 4
    + [Reply(200, None, answer("CHEMONTID:1", "CHEMONTID:2", "CHEMONTID:2"))],
    "SECOND": [Reply(200, None, answer("CHEMONTID:1"))],
    "UNKNOWN": [Reply(404, "no such key")],
    "OLD": [Reply(200, None, answer("CHEMONTID:9"))],
}


def make_mention_lines(*cids: int) -> str:
    subject_predicate = f"<{iri('reference:PMID1')}> <{iri('cito:discusses')}>"
    return "".join(
        f"{subject_predicate} <{iri(f'compound:CID{cid}')}> .\n" for cid in cids
    )


def expected_type_lines(*pairs: tuple[int, int]) -> list[str]:
    return sorted(
        f"<{iri(f'compound:CID{cid}')}> <{iri('rdf:type')}> <{iri(f'obo:CHEMONTID_{class_id}')}> ."
        for cid, class_id in pairs
    )


@pytest.fixture
def root(tmp_path) -> Path:
    """Create a store whose most recently modified mention release does not sort last by name."""
    texts = {
        "lit/PMID_CID/z-old/pmid_cid.ttl/part-0": make_mention_lines(2, 4),
        "lit/PMID_CID/a-new/pmid_cid.ttl/part-0": make_mention_lines(1, 2, 2)
        + "<cut> <off>\n",
        "lit/PMID_CID/a-new/pmid_cid.ttl/part-1": make_mention_lines(3, 5, 6),
        "lit/PMID_CID/newer-file.txt": "",
        "chem/void/v1/void.ttl": PREFIXES
        + "dataset:inchikey void:dataDump <ftp://one/pc_inchikey2compound_1.ttl.gz> ,\n"
        + "\t<ftp://mirror/pc_inchikey2compound_1.ttl.gz/> , "
        + "<ftp://one/pc_inchikey_value.ttl.gz> ,\n"
        + "\t<ftp://one/pc_inchikey2compound_2.ttl.gz> , <ftp://one/pc_inchikey2compound_0.ttl> .",
        "chem/inchikey/v1/pc_inchikey2compound_1.ttl": PREFIXES
        + "inchikey:SHARED\tsio:SIO_000011\tcompound:CID1 ,\n\t\tcompound:CID2 , compound:CID7 .\n"
        + "inchikey:UNKNOWN\tsio:SIO_000011\tcompound:CID3 .\n"
        + "inchikey:OLD\tsio:SIO_000011\tcompound:CID4 .\n"
        + "inchikey:OLD\tsio:is-attribute-of\tcompound:CID5 .\n",
        "chem/inchikey/v1/pc_inchikey2compound_2.ttl": PREFIXES
        + "inchikey:SECOND sio:SIO_000011 compound:CID1 .\n"
        + "inchikey:SHARED sio:SIO_000011 compound:CID1 .\n"
        + "inchikey:SECOND sio:SIO_000011 unbound:CID2 .\n",
        "chem/inchikey/v1/pc_inchikey2compound_unlisted.ttl": PREFIXES
        + "inchikey:UNLISTED sio:SIO_000011 compound:CID6 .\n",
    }
    write_files(tmp_path / "store", texts)
    os.utime(tmp_path / "store/lit/PMID_CID/z-old", (0, 0))
    return tmp_path / "store"


@pytest.fixture
def store(spark, root) -> FileStore:
    return FileStore(spark, Layout(root=str(root)))


@pytest.fixture
def client(tmp_path) -> ScriptedClient:
    return ScriptedClient(tmp_path / "client", SCRIPTED_RESPONSES)


@pytest.fixture
def service(client) -> Service:
    return Service(client, pause_seconds=0, max_in_flight=2)


def test_extraction_reads_only_listed_files_and_quarantines_invalid_lines(
    spark, store, tmp_path
):
    assert_rows(
        extract_pairs(store, f"{tmp_path}/out"),
        [
            ("CID1", "SHARED", 2),
            ("CID2", "SHARED", 1),
            ("CID1", "SECOND", 1),
            ("CID3", "UNKNOWN", 1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select(
            "first_line", "line_text"
        ),
        [(4, "<cut> <off>"), (8, "inchikey:SECOND sio:SIO_000011 unbound:CID2 .")],
    )


def test_interrupted_build_resumes_without_duplicate_requests(
    spark, root, store, service, client
):
    output_dir = root / "lit/compound_classes/a-new"
    GraphBuild(store, service).look_up(last_try=3)
    assert not output_dir.exists()

    resumed = GraphBuild(store, service)
    resumed.run()
    assert client.requests() == [
        ("SECOND", 1),
        *[("SHARED", i) for i in range(1, 6)],
        ("UNKNOWN", 1),
    ]
    assert read_output_lines(output_dir / "direct_parent.ttl") == expected_type_lines(
        (1, 1), (1, 1), (2, 1)
    )
    assert read_output_lines(
        output_dir / "alternative_parents.ttl"
    ) == expected_type_lines((1, 2), (1, 2), (2, 2), (2, 2))
    assert read_output_lines(output_dir / "failed_ids.txt") == [
        "CID3\tUNKNOWN\tnot_found\tno such key"
    ]
    assert ("CID2", "SHARED", 3, 2, "ok", 3) in collect_rows(resumed.report())

    provenance = read_ntriples(
        spark, [f"{root}/prov/compound_classes-a-new.ttl"]
    ).triples
    properties = dict(collect_rows(provenance, "p", "o"))
    names = ("store:category", "store:database", "store:release")
    assert [properties[iri(name)] for name in names] == [
        "lit",
        "compound_classes",
        "a-new",
    ]
    assert properties[iri("prov:wasAssociatedWith")] == f"tripleloom {__version__}"
    assert (iri("prov:used"), f"{root}/chem/void/v1/void.ttl") in collect_rows(
        provenance, "p", "o"
    )
    assert properties[iri("prov:startedAtTime")] <= properties[iri("prov:endedAtTime")]


def test_rebuild_overwrites_only_target_release(spark, root, store, service):
    graphs_dir = root / "lit/compound_classes"
    existing = {
        f"{name}/direct_parent.ttl/part-earlier": "earlier\n"
        for name in ("z-old", "other")
    }
    write_files(graphs_dir, existing)
    build = GraphBuild(store, service, "z-old", link_predicates=["sio:is-attribute-of"])
    build.run()
    assert_rows(
        compute_graph_sizes(spark, build.folder),
        [("direct_parent", 0, 0), ("alternative_parents", 0, 0)],
    )

    GraphBuild(store, service, "z-old").run()
    assert read_output_lines(
        graphs_dir / "z-old/direct_parent.ttl"
    ) == expected_type_lines((2, 1), (4, 9))
    assert read_output_lines(graphs_dir / "other/direct_parent.ttl") == ["earlier"]


def test_shared_cache_avoids_duplicate_lookups_across_builds(
    spark, root, store, service, client
):
    cache = AnswerCache(spark, f"{root}/cache")
    cache.merge(
        table(
            spark,
            "lookup_attempts",
            [make_attempt_row(1, "UNKNOWN", 0, 404, None, "gone")],
        )
    )
    GraphBuild(store, service, "z-old", cache=cache).run()
    GraphBuild(store, service, cache=cache).run()

    output_dir = root / "lit/compound_classes/a-new"
    assert client.requests() == [
        ("OLD", 1),
        ("SECOND", 1),
        *[("SHARED", i) for i in range(1, 6)],
    ]
    assert read_output_lines(output_dir / "direct_parent.ttl") == expected_type_lines(
        (1, 1), (1, 1), (2, 1)
    )
    assert read_output_lines(output_dir / "failed_ids.txt") == [
        "CID3\tUNKNOWN\tnot_found\tgone"
    ]


def test_strict_build_preserves_existing_graphs_until_input_is_valid(
    spark, root, tmp_path, capsys
):
    manifest = root / "chem/void/v1/void.ttl"
    graph_dir = root / "lit/compound_classes/a-new"
    attempts = [make_attempt_row(1, "SECOND", 0, 200, answer("CHEMONTID:1"))]
    replay_path = f"{write_tables(tmp_path / 'tables', lookup_attempts=attempts)}/lookup_attempts.parquet"
    write_files(graph_dir, {"direct_parent.ttl/part-0": "good\n"})

    def build_with_manifest(properties: str) -> None:
        manifest.write_text(f"{PREFIXES}dataset:inchikey {properties} .")
        cli.main(["build", "--root", str(root), "--replay", replay_path, "--strict"])

    for expected_error, properties in {
        "broken_manifest": "void:triples 3 ; void:dataDump <pc_inchikey2compound_2.ttl>",
        "no_key_files": "void:dataDump <other.ttl>",
        "missing_file": "void:dataDump <pc_inchikey2compound_0.ttl>",
        "empty_graphs": "void:dataDump <pc_inchikey2compound_1.ttl>",
    }.items():
        with pytest.raises(SystemExit, match="1"):
            build_with_manifest(properties)
        assert expected_error in capsys.readouterr().err
        assert (
            read_output_lines(graph_dir / "direct_parent.ttl") == ["good"]
            and not (root / "prov").exists()
        )
    build_with_manifest("void:dataDump <pc_inchikey2compound_2.ttl>")
    assert read_output_lines(graph_dir / "direct_parent.ttl") == expected_type_lines(
        (1, 1)
    )


def test_rejects_unknown_stores_and_releases(spark, root, store, service):
    with pytest.raises(FileNotFoundError):
        FileStore(spark, Layout(root=f"{root}/nowhere"))
    with pytest.raises(NoReleaseError):
        GraphBuild(store, service, release="../void")
    with pytest.raises(NoReleaseError):
        GraphBuild(
            FileStore(spark, Layout(root=str(root), manifest_database="none")), service
        )


def test_update_looks_up_only_new_keys_and_recovers_from_failure(
    spark, tmp_path, store, service, client, monkeypatch
):
    graph = ClassGraphTable(spark, f"{tmp_path}/table")
    graph.update(store, service, "z-old")
    old_state = collect_rows(graph.read())

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
        graph.update(store, service)
    assert_rows(graph.read(), old_state)

    changes = collect_rows(graph.update(store, service))
    assert sorted(
        (s.rpartition("/")[2], change_type) for _, s, _, change_type in changes
    ) == [
        *[("CID1", "added")] * 2,
        *[("CID2", "kept")] * 2,
        ("CID4", "removed"),
    ]
    assert_rows(
        graph.read(), [change[:3] for change in changes if change[3] != "removed"]
    )
    assert len(client.requests()) == len(set(client.requests())) == 8


def test_triple_store_skips_loaded_files_and_replaces_on_request(spark, tmp_path):
    def load(texts: dict[str, str], replace: bool = False) -> TripleStore:
        triple_store = TripleStore(spark, str(tmp_path))
        triple_store.load({"ntriples": create_lines_df(spark, texts)}, replace)
        return triple_store

    load({"a": "<s> <p> <1> .\n<s> <p> <1> .\nbroken", "empty": "# nothing"})
    resumed = load({"a": "<s> <p> <changed> .", "b": "<s> <q> <2> ."})
    assert_rows(
        resumed.report().drop("syntax"),
        [("a", 2, 1, 1, 1), ("empty", 0, 0, 0, 0), ("b", 1, 1, 1, 0)],
    )
    replaced = load({"a": "<s> <p> <changed> ."}, replace=True)
    assert_rows(replaced.triples("p").select("o", "file_path"), [("changed", "a")])
    assert replaced.quarantine().isEmpty()


def test_triple_store_copies_only_lines_from_new_files(spark, tmp_path, monkeypatch):
    triple_store = TripleStore(spark, f"{tmp_path}/table")
    dumps_dir = tmp_path / "dumps"
    dumps_dir.mkdir()
    (dumps_dir / "old.nt").write_text("<s> <p> <1> .\n")
    triple_store.load_paths({"ntriples": [str(dumps_dir)], "turtle": []})
    (dumps_dir / "new.nt").write_text("<s> <p> <2> .\nbroken\n")
    copied_lines = []

    def fake_load(lines_by_syntax, _):
        rows = lines_by_syntax["ntriples"].collect()
        copied_lines.append(
            sorted((Path(row.file_path).name, row.line_no) for row in rows)
        )

    monkeypatch.setattr(triple_store, "load", fake_load)
    for replace in (False, True):
        triple_store.load_paths({"ntriples": [str(dumps_dir)]}, replace)
    new_lines = [("new.nt", 1), ("new.nt", 2)]
    assert copied_lines == [new_lines, [*new_lines, ("old.nt", 1)]]


def test_cli_builds_with_custom_layout_and_namespaces(spark, root, tmp_path, capsys):
    attempts = [make_attempt_row(1, "OLD", 0, 200, answer("CHEMONTID:9"))]
    data_dir = write_tables(tmp_path / "tables", lookup_attempts=attempts)
    cli.main(
        [
            *(
                "build",
                "--root",
                str(root),
                "--replay",
                f"{data_dir}/lookup_attempts.parquet",
            ),
            *(
                "--link-predicate",
                "sio:is-attribute-of",
                "--layout",
                "graph_database=classes",
            ),
            *("--namespace", "obo=urn:obo:", "--namespace", "rdf=urn:rdf#"),
        ]
    )
    assert read_output_lines(root / "lit/classes/a-new/direct_parent.ttl") == [
        f"<{iri('compound:CID5')}> <urn:rdf#type> <urn:obo:CHEMONTID_9> ."
    ]
    stdout = capsys.readouterr().out
    assert "direct_parent" in stdout and "2 unreadable statements" in stdout


@pytest.mark.parametrize(
    "size, options",
    [('"2"', []), ("2", ["--full-turtle"]), ("2", ["--full-turtle", "manifests"])],
)
def test_cli_builds_from_dumps_in_public_namespaces(spark, tmp_path, size, options):
    pubchem = "http://rdf.ncbi.nlm.nih.gov/pubchem"
    texts = {
        "lit/PMID_CID/r/pmid_cid.ttl/part-0": f"<urn:a> <urn:b> <{pubchem}/compound/CID5> .\n",
        "pubchem/void/v/void.ttl": f"@prefix : <{pubchem}/void.ttl#> .\n"
        + "@prefix void: <http://rdfs.org/ns/void#> .\n"
        + f":inchikey void:triples {size} ; void:dataDump <ftp://x/pc_inchikey2compound.ttl.gz> .",
        "pubchem/inchikey/v/pc_inchikey2compound.ttl": f"@prefix k:\t<{pubchem}/inchikey/> .\n"
        + f"@prefix c:\t<{pubchem}/compound/> .\n"
        + "k:KEY\t<http://semanticscience.org/resource/SIO_000011>\tc:CID4 ,\n\t\tc:CID5 .\n",
    }
    write_files(tmp_path / "store", texts)
    attempts = [make_attempt_row(1, "KEY", 0, 200, answer("CHEMONTID:9"))]
    data_dir = write_tables(tmp_path / "tables", lookup_attempts=attempts)
    cli.main(
        [
            *(
                "build",
                "--root",
                f"{tmp_path}/store",
                "--layout",
                "chemistry_category=pubchem",
            ),
            *(
                "--replay",
                f"{data_dir}/lookup_attempts.parquet",
                "--public-namespaces",
                *options,
            ),
        ]
    )
    assert read_output_lines(
        tmp_path / "store/lit/compound_classes/r/direct_parent.ttl"
    ) == [
        f"<{pubchem}/compound/CID5> <http://www.w3.org/1999/02/22-rdf-syntax-ns#type> "
        "<http://purl.obolibrary.org/obo/CHEMONTID_9> ."
    ]


def test_inventory_derives_directory_mtimes_from_files(spark, tmp_path):
    root = tmp_path / "a store [1]"
    mtimes = {
        "c/d/v1/a b%.ttl": 30,
        "c/d/v1/deep/b.ttl": 10,
        "c/d/v2/a.ttl": 20,
        "c/d/note": 40,
    }
    write_files(root, dict.fromkeys(mtimes, "text"))
    for name, seconds in mtimes.items():
        os.utime(root / name, (seconds, seconds))
    cli.main(["inventory", "--root", str(root), "--output", f"{tmp_path}/listing"])
    listing = spark.read.parquet(f"{tmp_path}/listing")
    assert_rows(
        list_latest_release_files(listing, ".*", str(root)).select(
            "entry_path", "is_dir", "size_bytes"
        ),
        [(f"{root}/c/d/v1/a b%.ttl", False, 4), (f"{root}/c/d/v1/deep", True, None)],
    )
    inventory_store = FileStore(spark, Layout(root=str(root)), listing=listing)
    assert inventory_store.newest_releases(f"{root}/c/d", 3) == ["v1", "v2"]


def test_inventory_lists_empty_files_and_releases(spark, tmp_path):
    write_files(
        tmp_path, {"c/d/v1/a [b]%.ttl": "", "c/d/v1/_SUCCESS": "", "_work/d/x": "text"}
    )
    (tmp_path / "c/d/v2").mkdir()
    assert_rows(
        build_inventory(spark, str(tmp_path)).select("entry_path", "size_bytes"),
        [(f"{tmp_path}/c{name}", None) for name in ("", "/d", "/d/v1", "/d/v2")]
        + [(f"{tmp_path}/c/d/v1/a [b]%.ttl", 0)],
    )


def test_update_is_idempotent(spark, odd_dir, tmp_path):
    first = collect_rows(update_to_next_release(spark, odd_dir, str(tmp_path)))
    second = update_to_next_release(spark, odd_dir, str(tmp_path))
    assert {row[3] for row in first} == {"added", "kept", "removed"}
    assert_rows(second, [(*row[:3], "kept") for row in first if row[3] != "removed"])
    assert spark.read.parquet(f"{tmp_path}/graph/0000000[2-9]-*").isEmpty()


def test_cli_loads_files_and_runs_queries(spark, root, tmp_path, data_dir):
    cli.main(
        ["load", "--table", f"{tmp_path}/table", "--turtle", f"{root}/chem/inchikey"]
    )
    assert TripleStore(spark, f"{tmp_path}/table").triples().count() == 9
    cli.main(
        [
            "query",
            "export_failed_ids",
            "--data-dir",
            data_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    output_lines = read_output_lines(tmp_path / "out/files/failed_ids.txt")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/result"), [(line,) for line in output_lines]
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "--base-url http://classes.example.org/ --release none",
        "--base-url http://classes.example.org/ --max-tries 0",
        "--base-url http://classes.example.org/ --layout unknown=x",
        "--base-url http://classes.example.org/ --link-predicate unknown:x",
    ],
)
def test_cli_rejects_invalid_arguments(spark, root, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["build", "--root", str(root), *arguments.split()])
    assert exc_info.value.code == 2
    assert not (root / "_work").exists()
