"""Tests for WARC archive round trips and capture index ordering."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, nullif, timestamp_seconds

from tests.llm.corpus import ODD_TEXTS, index_by_key
from tripleloom.llm import queries, warc
from tripleloom.llm.capture_index import build_capture_index, argsort_sorted_runs

PAGE_SCHEMA = "page_id long, url string, html string"
# A synthetic WARC record, used both as page content and as a standalone archive.
RECORD = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip_warc(spark, output_dir: Path, rows, **options):
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 text", "2 original"
    )
    captured_at = timestamp_seconds(nullif("page_id", lit(1)))
    warc.write_archives(pages, str(output_dir), captured_at, **options)
    return warc.resolve_revisits(warc.read_archives(spark, str(output_dir)))


@pytest.mark.parametrize("least", [0, 4])
def test_round_trip(spark, tmp_path, least):
    htmls = [*ODD_TEXTS, *ODD_TEXTS, RECORD, "x" * (2**24 if least else 9), "last"]
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
    rows[3:5] = (3, None, htmls[3]), (4, "http://a.org/\r\nWARC-Type: x", htmls[4])
    records = round_trip_warc(
        spark,
        tmp_path / "warc",
        [*rows, rows[7], (None, "u", "h")],
        min_revisit_bytes=least,
    ).collect()
    payloads = [(html or "").encode() for html in htmls]
    response_ids = {
        payload: i for i, payload in enumerate(payloads) if len(payload) >= least
    }
    assert sorted(record.page_id for record in records) == sorted(
        [*range(len(rows)), 7]
    )
    for record in records:
        payload = payloads[record.page_id]
        last_id = response_ids.get(payload, record.page_id)
        assert (record.record_type, record.refers_to_page, record.payload) == (
            ("revisit", last_id, None)
            if last_id > record.page_id
            else ("response", None, payload)
        )
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            digest(payload),
        )
        content = Path(record.archive.removeprefix("file:")).read_bytes()
        member = gzip.decompress(content[record.offset : record.offset + record.length])
        assert (
            member.startswith(b"WARC/1.1\r\n") and record.record_id.encode() in member
        )
    assert {
        (record.url, record.date) for record in records if record.page_id in (1, 3, 4)
    } == {
        ("http://a.org/1", "1970-01-01T00:00:00Z"),
        ("about:blank", "1970-01-01T00:00:03Z"),
        ("http://a.org/%0D%0AWARC-Type:%20x", "1970-01-01T00:00:04Z"),
    }


def test_duplicate_page_ids_keep_distinct_payloads(spark, tmp_path):
    htmls = [(2, "a"), (2, "bb"), (2, "own"), (3, "a"), (3, "bb")]
    rows = [(page_id, "http://a.org/", html) for page_id, html in htmls]
    records = round_trip_warc(spark, tmp_path / "warc", rows).orderBy(
        "page_id", "payload_bytes"
    )
    assert records.select(
        "page_id", "payload_bytes", "payload", "refers_to_page"
    ).collect() == [
        (2, 1, None, 3),
        (2, 2, None, 3),
        (2, 3, b"own", None),
        (3, 1, b"a", None),
        (3, 2, b"bb", None),
    ]


def test_reads_external_archives_and_rejects_truncated_ones(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(RECORD.encode() * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(RECORD.encode() * 3))
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert [record.payload for record in records] == [b"hi"] * 5
    (tmp_path / "cut.warc").write_bytes(RECORD.encode()[:-5])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_stably(sorted_runs):
    keys = list(chain.from_iterable(sorted_runs))
    offsets = list(accumulate(map(len, sorted_runs), initial=0))
    assert argsort_sorted_runs(keys, offsets) == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_capture_index_is_sorted_and_splits_hot_url_across_shards(spark):
    rng = random.Random(9)
    keys = {
        "https://WWW.a.org:443/x#top": "org,a)/x",
        "http://a.org/x": "org,a)/x",
        None: ")/",
    }
    urls = [*keys] * 150
    keys |= {f"http://u@s{i}.b.com?q": f"com,b,s{i})/?q" for i in range(200)}
    rows = [
        (
            url,
            rng.choice([None, "2020-01-01T00:00:00Z", f"{rng.randint(2001, 2024)}"]),
            f"r{i}",
        )
        for i, url in enumerate([*urls, *keys])
    ]
    rows += rows[:5]
    records = spark.createDataFrame(rows, "url string, date string, record_id string")
    index = sorted(
        build_capture_index(records.selectExpr("*", "1 shard"), 40).collect()
    )
    expected, capture_counts = [], Counter()
    for key, _, record_id in sorted(
        (keys[url], date or "", id_) for url, date, id_ in rows
    ):
        capture_counts[key] += 1
        expected.append((key, capture_counts[key], record_id))
    assert [
        (row.url_key, row.capture_no, row.capture.record_id) for row in index
    ] == expected
    assert max(Counter(row.shard for row in index).values()) < 80


def test_empty_table(spark, tmp_path):
    assert build_capture_index(round_trip_warc(spark, tmp_path / "warc", [])).isEmpty()


def test_query_reads_back_every_page(spark, data_dir, duck):
    actual = index_by_key(queries.archived_pages(spark, data_dir), "page_id")
    assert {
        page_id: (row.payload_bytes, row.payload_digest)
        for page_id, row in actual.items()
    } == {
        page_id: (len(html.encode()), digest(html.encode()))
        for page_id, html in duck.sql("SELECT page_id, html FROM pages").fetchall()
    }
