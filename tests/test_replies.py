"""The kind of a reply, and the classes in its body. Broken bodies are made up for the test."""

from __future__ import annotations

import pytest

from tests.support import answer, assert_rows, make_attempt_row, collect_rows, table
from tripleloom.functions.replies import MAX_NAME_LENGTH
from tripleloom.lookup import attempts
from tripleloom.lookup.client import Reply, classify_reply

A = '{"chemont_id": "A"}'
B = '{"chemont_id": "B"}'

# Values that exceed default JSON parser limits, and one at the still-enforced name length limit.
EDGE_CASE_BODIES = [
    *["1" * length for length in (1200, 5000)],
    *["[" * depth + "]" * depth for depth in (1100, 30_000)],
    f'{{"{"n" * MAX_NAME_LENGTH}": 1}}',
]


def body(direct_parent: str, alternative_parents: str) -> str:
    return f'{{"alternative_parents": {alternative_parents}, "direct_parent": {direct_parent}}}'


# Each case is (body, expected direct parent, expected alternative parents).
WELL_FORMED = [
    (answer("A", "B", "A", "B"), "A", ("B", "A", "B")),
    (f' \r\n\t{{ "x" : [1.5e3, {{}}], "direct_parent" :{A} }}\n', "A", None),
    (body("null", "[]"), None, ()),
    (body('"A"', f"[{B}]"), None, ("B",)),
    (body(f"[{A}]", f"[{B}]"), None, ("B",)),
    (body('""', f"[{B}]"), None, ("B",)),
    (body('{"chemont_id": 7}', f"[{B}]"), None, ("B",)),
    (body('{"chemont_id": true}', f'[{B}, {{"chemont_id": -7}}]'), None, None),
    (body(f'{{"chemont_id": {A}}}', '[{"chemont_id": ["B"]}]'), None, None),
    (body('{"chemont_id": "7"}', '[{"chemont_id": "null"}]'), "7", ("null",)),
    (body('{"chemont_id": ""}', '[{"chemont_id": "{\\"\\u00e9"}]'), "", ('{"é',)),
    (body(A, B), "A", None),
    (body(A, f'"[{B.replace(chr(34), "")}]"'), "A", None),
    (body(A, f"[{B}, null]"), "A", None),
    (body(A, f"[{B}, {{}}]"), "A", None),
    (body(A, f'["B", {B}]'), "A", None),
    (body(A, f"[[{B}], {B}]"), "A", None),
    (body(A, '[{"chemont_id": null}]'), "A", None),
    (f'{{"name": 1, "name": 2, "direct_parent": {A}}}', "A", None),
    (f'{{"Direct_Parent": {A}, "nested": {{"direct_parent": {B}}}}}', None, None),
    (f'[{{"direct_parent": {A}}}]', None, None),
    (body(A, '"x", "k": 1, "k": 2'), "A", None),
    (body('"x", "k": 1, "k": 2', f"[{B}]"), None, ("B",)),
    (body('{"chemont_id": "7", "k": 1, "k": 2}', "7"), "7", None),
    (body("7", '[{"chemont_id": "7", "k": 1, "k": 2}]'), None, ("7",)),
    *[(body(A, f'[{B}], "extra": {value}'), "A", ("B",)) for value in EDGE_CASE_BODIES],
    *[(body(A, f'"x", "extra": {value}'), "A", None) for value in EDGE_CASE_BODIES],
    *[
        (body(f'{{"chemont_id": {value}}}', f"[{B}]"), None, ("B",))
        for value in EDGE_CASE_BODIES
    ],
    *[(value, None, None) for value in EDGE_CASE_BODIES],
    *[(text, None, None) for text in ("{}", "[]", "null", "0", '"text"', '""', "true")],
]

MALFORMED = [
    None,
    "",
    " ",
    "<html>busy</html>",
    answer("A", "B")[:-1],
    answer("A", "B")[:30],
    answer("A") + " trailing",
    answer("A") + answer("B"),
    answer("A") + "," + answer("B"),
    answer("A") + "]",
    answer("A") + "]}",
    answer("A") + ',{"_seal": 1}]}',
    "{'direct_parent': null}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "raw\ttab"}',
    '{"a": "bad \\x escape"}',
    '{"a": 1} // comment',
    body('{"chemont_id": "A",}', f"[{B}]"),
    body(A, f"[{B} {B}]"),
    '1, "a": 2',
    "1, 2",
    "[" * 30_000 + "1[]" + "]" * 30_000,
    "[" * 30_000 + "]" * 29_999,
    f'{{"n{"n" * MAX_NAME_LENGTH}": 1}}',
]

# Each case is (HTTP status, error text, body, expected kind).
RESPONSE_KIND_CASES = [
    (200, None, "{}", "ok"),
    (299, "HTTP:404", "{}", "ok"),
    (300, None, "{}", "failed"),
    (404, None, "{}", "not_found"),
    (None, "request failed with status:404", None, "not_found"),
    (200, "moved to /public/404.html", "<html>", "not_found"),
    (500, "404", None, "failed"),
    (None, None, None, "failed"),
    *[(200, None, text, "ok") for text, _, _ in WELL_FORMED],
    *[(200, None, text, "failed") for text in MALFORMED],
]


def test_json_fields_are_parsed_independently(spark):
    attempt_rows = [
        make_attempt_row(i, "K", i, 200, text)
        for i, (text, _, _) in enumerate(WELL_FORMED)
    ]
    parsed = attempts.parse_successful_replies(
        table(spark, "lookup_attempts", attempt_rows + attempt_rows)
    )
    assert_rows(
        parsed, [(i, "K", True, *case[1:]) for i, case in enumerate(WELL_FORMED)]
    )


def test_malformed_bodies_yield_null_classes(spark):
    attempt_rows = [
        make_attempt_row(i, "K", i, 200, text) for i, text in enumerate(MALFORMED)
    ]
    parsed = attempts.parse_successful_replies(
        table(spark, "lookup_attempts", attempt_rows)
    )
    assert_rows(parsed, [(i, "K", False, None, None) for i in range(len(MALFORMED))])


@pytest.mark.parametrize("members", [(), ("superclass",), attempts.PARENTS])
def test_reply_kind_is_independent_of_parsed_fields(spark, members):
    attempt_rows = [
        make_attempt_row(i, "K", 0, case[0], case[2], case[1])
        for i, case in enumerate(RESPONSE_KIND_CASES)
    ]
    parsed = attempts.parse_attempts(
        table(spark, "lookup_attempts", attempt_rows), *members
    )
    assert [kind for _, kind in sorted(collect_rows(parsed, "attempt_id", "kind"))] == [
        case[3] for case in RESPONSE_KIND_CASES
    ]


def test_classify_reply_matches_attempt_log_classification():
    assert [classify_reply(Reply(*case[:3])) for case in RESPONSE_KIND_CASES] == [
        case[3] for case in RESPONSE_KIND_CASES
    ]
