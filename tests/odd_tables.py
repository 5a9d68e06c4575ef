"""Small random tables, made up for the tests, that are as odd as their schemas allow.

Values come from short lists, so that rows repeat, keys collide and graphs have cycles.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from itertools import cycle

from tests.support import answer, timestamp_at, iri, make_line_rows
from tripleloom.vocabulary import VOCABULARY

# The last two sort differently by code point and by UTF-16 code unit.
TEXTS = ["", " ", "a\tb", 'say "x"\\n', "two\nlines\r", "é", "é", "￮", "\U0001f9ea"]
PUBLICATIONS = [
    *[iri(f"reference:PMID{i}") for i in range(12)],
    "_:b1",
    "_:",
    *TEXTS[-2:],
]
COMPOUNDS = [
    *[iri(f"compound:CID{i}") for i in (*range(14), 900000001)],
    iri("compound:") + iri("compound:CID1"),
    iri("compound:CID2\n"),
    iri("compound:"),
    "CID3",
    PUBLICATIONS[1],
    *TEXTS[-2:],
]
KEYS = [
    *[f"{first * 14}-{second * 10}-N" for first in "ABCD" for second in "STUV"],
    "ZZZZZZZZZZZZZZ-ZZZZZZZZSA-N",
    "A" * 14,
    "-",
    *TEXTS[:3],
]
CLASSES = [
    *[f"CHEMONTID:{7000000 + i}" for i in range(9)],
    "chemontid:7000001",
    "7",
    "",
    "é",
]
DATES = [
    "2020-02-29",
    "2021-02-29",
    "1999-12-31",
    "0001-01-01",
    "0000-01-01",
    "2020-1-01",
    "2020",
]
RELEASES = ["r1", "r10", "r2 [x]*", "_r/3%"]
DATABASES = [f"/rdf/{category}/{name}" for category in ("a", "é b") for name in "wxyz"]
RELEASE_PATHS = [
    f"{database}/v{version}" for database in DATABASES for version in (1, 9, 10)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for each table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "mention_triples": _generate_mention_triples(rng),
        "key_triples": _generate_key_triples(rng),
        "reference_triples": _generate_reference_triples(rng),
        "lookup_attempts": _generate_lookup_attempts(rng),
        "store_entries": _generate_store_entries(rng),
    }
    with_duplicates = {
        name: rows + rng.sample(rows, len(rows) // 4) for name, rows in tables.items()
    }
    return with_duplicates | {
        "mention_lines": _add_line_number_gaps(
            make_line_rows(_generate_mention_files(rng))
        ),
        "turtle_lines": _add_line_number_gaps(
            make_line_rows(_generate_turtle_files(rng))
        ),
        "class_terms": _generate_class_terms(rng),
        "build_runs": _generate_build_runs(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    base_seconds = rng.choice([0, 0, 3_570, 28 * 86_400, -60 * 365 * 86_400])
    return timestamp_at(
        base_seconds + rng.choice([0, 0.000_001, 0.5, 30, 60, 120.000_001, 900])
    )


def _random_nullable_list(rng: random.Random, values: list) -> list | None:
    return rng.choice(
        [None, *[rng.choices([*values, None], k=size) for size in (0, 1, 2, 3)]]
    )


def _make_triple(
    rng: random.Random, s: str, predicate: str, o: str, kind: str = "iri"
) -> tuple:
    kind = rng.choices([kind, "iri", "literal", "bnode", "IRI"], [20, 1, 1, 1, 1])[0]
    datatype = rng.choices([None, iri("xsd:date"), "not an IRI", "en"], [20, 2, 1, 1])[
        0
    ]
    language = rng.choices([None, "en", "EN", "en_GB", ""], [20, 4, 1, 1, 1])[0]
    return s, iri(predicate), o, kind, datatype, language


def _generate_mention_triples(rng: random.Random) -> list[tuple]:
    predicates = ["cito:discusses"] * 8 + ["cito:cites", "sio:SIO_000011"]
    return [
        (
            *_make_triple(
                rng, *map(rng.choice, (PUBLICATIONS, predicates, COMPOUNDS[1:]))
            ),
            rng.choice(RELEASES),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        )
        for _ in range(240)
    ]


def _generate_key_triples(rng: random.Random) -> list[tuple]:
    keys = [*[iri(f"inchikey:{key}") for key in KEYS], KEYS[0], "_:k"]
    predicates = ["sio:SIO_000011"] * 6 + ["sio:is-attribute-of", "rdf:type"]
    return [
        (
            *_make_triple(rng, *map(rng.choice, (keys, predicates, COMPOUNDS))),
            source_file,
        )
        for source_file in rng.choices([None, "a.ttl", "b.ttl"], k=90)
    ]


def _generate_reference_triples(rng: random.Random) -> list[tuple]:
    properties = [
        (
            "rdf:type",
            [iri("fabio:JournalArticle"), iri("fabio:ReviewArticle"), "other"],
            "iri",
        ),
        ("dct:title", TEXTS, "literal"),
        ("dct:date", [*DATES, "2020-02-29\n"], "literal"),
        ("dct:source", ["_:b1", "_:"], "bnode"),
        ("fabio:hasSubjectTerm", ["t1", *TEXTS[-2:]], "iri"),
        ("cito:cites", [*PUBLICATIONS, "undescribed"], "iri"),
        ("cito:discusses", COMPOUNDS, "iri"),
    ]
    return [
        _make_triple(
            rng, rng.choice(PUBLICATIONS[1:]), predicate, rng.choice(values), kind
        )
        for predicate, values, kind in rng.choices(properties, k=200)
    ]


def _generate_lookup_attempts(rng: random.Random) -> list[tuple]:
    mistyped = {
        "direct_parent": {"chemont_id": 7},
        "alternative_parents": [{"chemont_id": "7"}],
    }
    rows = []
    for key, failure_rate in zip(KEYS[1:], cycle([0, 0.5, 0, 0.9, 0, 1])):
        for _ in range(rng.choice([1, 2, 5, 11, 14])):
            classes = rng.choices([*CLASSES, None], k=rng.randint(1, 6))
            valid_body = answer(*classes, superclass=rng.choice(CLASSES[2:5]))
            responses = [(200, None, valid_body)] * 8 + [
                (299, ":404", "null"),
                (404, None, valid_body),
            ]
            responses += [(200, None, json.dumps(mistyped)), (None, "a\tb:404\n", None)]
            if rng.random() < failure_rate:
                responses = [
                    (200, None, body)
                    for body in (None, "", valid_body[:-1], valid_body + "x")
                ]
                responses += [
                    (429, "slow\ndown", None),
                    (None, None, None),
                    (300, "", valid_body),
                ]
            latency_ms = rng.choice([None, -1, 0, 500, 30_000, 4_000_000])
            timestamps = _random_timestamp(rng), _random_timestamp(rng)
            rows.append(
                (len(rows) - 5, key, *timestamps, latency_ms, *rng.choice(responses))
            )
    return rows


def _generate_class_terms(rng: random.Random) -> list[tuple]:
    return [
        (
            class_id,
            rng.choice([None, *TEXTS]),
            _random_nullable_list(rng, CLASSES),
            rng.random() < 0.4,
            rng.choice([None, *CLASSES]),
        )
        for class_id in CLASSES[1:]
    ]


def _generate_store_entries(rng: random.Random) -> list[tuple]:
    directories = [
        *RELEASE_PATHS,
        *[f"/rdf/lit/PMID_CID/{name}" for name in ("2024-12-01", "2025-03-01")],
        *[f"/rdf/chem/void/{name}" for name in ("v9", "v10")],
        *["/rdf", "/rdf/a//v1", "/rdf/a/x/v1/", "/other/a/x/v1"],
    ]
    names = ["a.ttl", "b\n.ttl.gz", "a.TTL", "a.ttl\n", "deeper/a.ttl"]
    child_paths = [f"{release}/{name}" for release in RELEASE_PATHS for name in names]
    child_paths += [
        f"/rdf/chem/inchikey/v9/pc_inchikey2compound_{i}.ttl" for i in (0, 1, 5)
    ]
    return [
        (path, True, None, timestamp_at(rng.randrange(2))) for path in directories
    ] + [
        (path, rng.random() < 0.2, rng.choice([None, 0, 7]), timestamp_at(5))
        for path in child_paths
    ]


def _generate_build_runs(rng: random.Random) -> list[tuple]:
    return [
        (
            run_id,
            *release.split("/")[2:],
            rng.choice([None, *TEXTS]),
            _random_timestamp(rng),
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            _random_nullable_list(rng, [*RELEASE_PATHS, ""]),
            _random_nullable_list(rng, [release, release, *RELEASE_PATHS[:2]]),
        )
        for run_id, release in enumerate(rng.choices(RELEASE_PATHS, k=80), -1)
    ]


def _add_line_number_gaps(lines: list[tuple]) -> list[tuple]:
    return [
        (path, line_no * line_no * 50 - 1_000, text) for path, line_no, text in lines
    ]


def _generate_mention_files(rng: random.Random) -> dict[str, str]:
    templates = ["<{}> <p> <{}> ."] * 6 + [
        "<{}><p><{}>.#\r",
        '<{}> <p> "{}" .',
        "<{}> <p> <{}>",
        "#",
    ]
    return {
        f"/rdf/lit/PMID_CID/{release}/{name}": "\n".join(
            template.format(rng.choice(PUBLICATIONS), rng.choice(COMPOUNDS).strip())
            for template in rng.choices(templates, k=20)
        )
        for release in ("2024-12-01", "2025-03-01", "unlisted")
        for name in (
            "pmid_cid.ttl/part-0",
            "pmid_cid.ttl/a b/_part:[1].gz",
            "other.ttl/part-0",
        )
    }


def _generate_turtle_files(rng: random.Random) -> dict[str, str]:
    namespaces = VOCABULARY.namespaces(
        "dataset", "void", "inchikey", "compound", "sio", "fabio"
    )
    header = "".join(
        f"@prefix {prefix}: <{ns}> .\n" for prefix, ns in namespaces.items()
    )
    link_templates = ["inchikey:{} sio:SIO_000011 compound:CID{} ."] * 8 + [
        "inchikey:{} a <k> ;\r\n# note.\n sio:SIO_000011 compound:CID{},\n<CID3> ; .",
        "inchikey:{} sio:is-attribute-of compound:CID{} .",
        "inchikey:{} sio:SIO_000011 compound:CID{}",
        "inchikey:{} sio:SIO_000011 unbound:CID{} .",
    ]
    texts = {}
    for release in ("v9", "v10", "unlisted"):
        texts[f"void/{release}/void.ttl"] = (
            "dataset:inchikey void:dataDump <a/pc_inchikey2compound_0.ttl.gz/>,\n"
            '  <b/pc_inchikey2compound_0.gz.ttl>, "pc_inchikey2compound_1.ttl", <other.ttl>, </>,\n'
            "  <pc_inchikey2compound/missing.ttl> .\n"
            "dataset:reference void:dataDump <a/pc_type.ttl.gz> ."
        )
        for i in range(3):
            texts[f"inchikey/{release}/pc_inchikey2compound_{i}.ttl"] = "\n".join(
                template.format(rng.choice(KEYS), rng.randrange(14))
                for template in rng.choices(link_templates, k=20)
            )
        texts[f"reference/{release}/pc_type.ttl"] = "\n".join(
            f"<{publication}> a fabio:{rng.choice(['JournalArticle', 'Book'])} ."
            for publication in rng.choices(PUBLICATIONS, k=12)
        )
    return {f"/rdf/chem/{name}": header + text for name, text in texts.items()}
