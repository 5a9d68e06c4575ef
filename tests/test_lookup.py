"""Tests for the retry policy, service calls and request log reports. All responses are mocked."""

from __future__ import annotations

import io
import time
import urllib.error
import urllib.request
from itertools import pairwise

import pytest

from tests.support import (
    ScriptedClient,
    answer,
    assert_rows,
    timestamp_at,
    make_attempt_row,
    read_output_lines,
    collect_rows,
    table,
)
from tripleloom.lookup import attempts, followup, monitoring
from tripleloom.lookup.cache import AnswerCache
from tripleloom.lookup.client import Reply, Request, ask, http_get
from tripleloom.lookup.fetch import (
    TRY_SCHEMA,
    Service,
    TryLog,
    fetch,
    make_replay_service,
)

BUSY = Reply(503, "busy")
UNKNOWN = Reply(404)
FOUND = Reply(200, None, answer("A", "B"))
SCRIPTED_RESPONSES = {
    "at-once": [FOUND],
    "cut-off": [Reply(200, None, '{"direct'), BUSY, FOUND],
    "unknown": [BUSY, UNKNOWN],
    "eleventh": [BUSY] * 10 + [FOUND],
    "twelfth": [BUSY] * 11 + [FOUND],
}
EXPECTED_OUTCOMES = [
    ("at-once", "ok", 1),
    ("cut-off", "ok", 3),
    ("unknown", "not_found", 2),
    ("eleventh", "ok", 11),
    ("twelfth", "exhausted", 11),
]
ALL_REQUESTS = sorted(
    (key, try_no)
    for key, _, tries in EXPECTED_OUTCOMES
    for try_no in range(1, tries + 1)
)


@pytest.fixture
def keys(spark):
    return table(spark, "inchikey string", [(key,) for key in SCRIPTED_RESPONSES] * 2)


@pytest.fixture
def log(spark):
    """Build a request log from the scripted responses, with duplicates. IDs break timestamp ties."""
    records = [
        make_attempt_row(
            100 * key_index + i,
            key,
            i // 2,
            response.http_status,
            response.body,
            response.error_text,
        )
        for key_index, (key, responses) in enumerate(
            {**SCRIPTED_RESPONSES, "open": [BUSY] * 10}.items()
        )
        for i, response in enumerate(responses)
    ]
    return table(spark, "lookup_attempts", (records * 2)[::-1])


def test_outcome_uses_only_first_eleven_attempts(log):
    actual_df = attempts.outcomes(log).select("inchikey", "outcome", "tries")
    assert_rows(actual_df, [*EXPECTED_OUTCOMES, ("open", "pending", 10)])


def test_each_attempt_is_sent_once_and_logged(spark, tmp_path, keys):
    client = ScriptedClient(tmp_path, SCRIPTED_RESPONSES)
    try_log = TryLog(spark, f"{tmp_path}/tries")
    fetch(keys, Service(client, "base/", pause_seconds=0, keys_per_commit=2), try_log)
    assert_rows(try_log.outcomes().drop("error_text"), EXPECTED_OUTCOMES)
    assert_rows(
        try_log.answers(),
        [(key, "A", ["B"]) for key, outcome, _ in EXPECTED_OUTCOMES if outcome == "ok"],
    )
    assert_rows(
        try_log.read().select("inchikey", "try_no", "request_url"),
        [(key, try_no, f"base/{key}.json") for key, try_no in ALL_REQUESTS],
    )
    assert client.requests() == ALL_REQUESTS


def test_only_last_batch_waits_for_retry_backoff(spark, tmp_path):
    responses = {f"K{i}": [BUSY, FOUND] for i in range(12)}
    service = Service(
        ScriptedClient(tmp_path, responses), "", 1, pause_seconds=6, keys_per_commit=6
    )
    try_log = TryLog(spark, f"{tmp_path}/tries")
    fetch(
        table(spark, "inchikey string", [(key,) for key in responses]), service, try_log
    )
    (first_batch_dir,) = tmp_path.glob("tries/00000000-*")
    assert {
        try_no
        for (try_no,) in collect_rows(
            spark.read.parquet(str(first_batch_dir)), "try_no"
        )
    } == {1}
    sent_at = {
        row[:2]: row[2]
        for row in collect_rows(try_log.read(), "inchikey", "try_no", "requested_at")
    }
    assert all(
        (sent_at[key, 2] - sent_at[key, 1]).total_seconds() >= 6 for key in responses
    )


def test_malformed_stored_response_is_reported(spark, tmp_path):
    try_log = TryLog(spark, str(tmp_path))
    try_log.append(
        table(
            spark,
            TRY_SCHEMA,
            [("K", 1, "", timestamp_at(0), 1, "ok", 200, None, "{cut off")],
        )
    )
    assert_rows(try_log.outcomes(), [("K", "exhausted", 1, "unreadable reply")])


def test_restart_resumes_from_logged_attempts(spark, tmp_path, keys):
    client = ScriptedClient(tmp_path, SCRIPTED_RESPONSES)
    service = Service(client, pause_seconds=0)
    fetch(keys, service, TryLog(spark, f"{tmp_path}/tries"), last_try=2)
    assert client.requests() == [request for request in ALL_REQUESTS if request[1] <= 2]
    for _ in range(2):
        fetch(keys, service, TryLog(spark, f"{tmp_path}/tries"))
        assert client.requests() == ALL_REQUESTS


def test_in_flight_requests_stay_within_limit(spark, tmp_path):
    def slow_client(_: Request) -> Reply:
        started_at = time.time()
        time.sleep(0.03)
        return Reply(404, f"{started_at} {time.time()}")

    try_log = TryLog(spark, str(tmp_path))
    fetch(
        spark.range(0, 60, 1, 8).selectExpr("string(id) inchikey"),
        Service(slow_client, "", 2),
        try_log,
    )
    intervals = [
        tuple(map(float, text.split()))
        for (text,) in collect_rows(try_log.read(), "error_text")
    ]
    assert len(intervals) == 60
    assert (
        max(sum(start <= now < end for start, end in intervals) for now, _ in intervals)
        <= 2
    )


def test_replay_stops_at_end_of_log(spark, tmp_path, log):
    keys_df = table(
        spark,
        "inchikey string",
        [(key,) for key in (*SCRIPTED_RESPONSES, "open", "never asked")],
    )
    try_log = TryLog(spark, str(tmp_path))
    fetch(keys_df, make_replay_service(log), try_log)
    assert_rows(
        try_log.outcomes().drop("error_text"),
        [*EXPECTED_OUTCOMES, ("open", "pending", 10)],
    )


def test_retry_backoff_does_not_block_other_keys():
    def failing_client(_: Request) -> Reply:
        raise ConnectionError

    results = list(
        ask(
            [Request("a", "", 1), Request("b", "", 1)],
            failing_client,
            3,
            pause_seconds=0.05,
        )
    )
    assert [(attempt["inchikey"], attempt["try_no"]) for attempt in results] == [
        (key, try_no) for try_no in (1, 2, 3) for key in "ab"
    ]
    assert {(attempt["kind"], attempt["error_text"]) for attempt in results} == {
        ("failed", "ConnectionError")
    }
    request_times = [
        attempt["requested_at"] for attempt in results if attempt["inchikey"] == "a"
    ]
    assert all(later - earlier >= 50_000 for earlier, later in pairwise(request_times))


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_not_found(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO("é".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    response = http_get(Request("K", "http://classes.example.org/K.json", 1))
    assert (response.http_status, response.body) == (404, "é")


@pytest.mark.parametrize(
    "rule", [{"max_in_flight": 0}, {"max_tries": 0}, {"pause_seconds": -1}]
)
def test_invalid_service_config_is_rejected(rule):
    with pytest.raises(ValueError):
        Service(http_get, **rule)


def test_cache_keeps_latest_definitive_response(spark, tmp_path):
    first_batch = [
        make_attempt_row(2, "a", 20, 200, answer("new")),
        make_attempt_row(3, "b", 5, 200, answer("B")),
    ]
    second_batch = [
        make_attempt_row(1, "a", 10, 200, answer("old")),
        make_attempt_row(4, "a", 30),
        make_attempt_row(5, "b", 5, 404),
        make_attempt_row(6, "only failed", 0),
    ]
    for batch in (first_batch, second_batch, first_batch):
        AnswerCache(spark, str(tmp_path)).merge(table(spark, "lookup_attempts", batch))
    assert_rows(
        AnswerCache(spark, str(tmp_path)).read(),
        [
            ("a", 2, timestamp_at(20), "ok", "new", []),
            ("b", 5, timestamp_at(5), "not_found", None, None),
        ],
    )


def test_history_treats_null_class_as_distinct_value(spark):
    bodies = [answer("A"), "cut off", answer("A"), "{}", answer(None), answer("A")]
    records = [make_attempt_row(i, "K", i, 200, body) for i, body in enumerate(bodies)]
    assert_rows(
        followup.direct_parent_history(table(spark, "lookup_attempts", records * 2)),
        [
            ("K", 1, "A", timestamp_at(0), timestamp_at(3), 2),
            ("K", 2, None, timestamp_at(3), timestamp_at(5), 2),
            ("K", 3, "A", timestamp_at(5), None, 1),
        ],
    )


def test_hourly_load_includes_in_flight_requests_from_previous_hour(spark):
    timings = [
        (3599, 1500),
        (3599, 1000),
        (3600, 10),
        (3600, 10),
        (3600, 0),
        (3600, None),
        (3601, 5),
    ]
    records = [
        make_attempt_row(i, "K", start, latency_ms=latency)
        for i, (start, latency) in enumerate(timings)
    ]
    load_df = monitoring.hourly_load(
        table(spark, "lookup_attempts", records * 2), limit=2
    )
    assert_rows(load_df, [(timestamp_at(0), 2, 2, 0), (timestamp_at(3600), 3, 3, 2)])


def test_each_failed_id_is_written_on_one_line(spark, tmp_path):
    pairs_df = table(
        spark, "cid string, inchikey string", [(f"C{key}", key) for key in "abcd"]
    )
    outcomes_df = table(
        spark,
        "inchikey string, outcome string, error_text string",
        [
            ("a", "exhausted", 'x\t"y"\r\n'),
            ("b", "not_found"),
            ("c", "pending"),
            ("d", "ok"),
        ],
    )
    followup.write_failed_ids(pairs_df, outcomes_df, str(tmp_path))
    assert read_output_lines(tmp_path) == [
        'Ca\ta\texhausted\tx "y"  ',
        "Cb\tb\tnot_found\t",
    ]
