"""Tests for suffix arrays and exact substring deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    ODD_TEXTS,
    index_by_key,
    documents,
    apply_random_edits,
    generate_random_text,
    add_edge_cases,
)
from tests.support import counting_work
from tripleloom.llm import queries, suffix_dedup
from tripleloom.llm.anchors import iter_anchor_segments
from tripleloom.llm.arrays import unpack_binary_array
from tripleloom.llm.suffix_arrays import build_suffix_arrays

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"aab", b"\x00", b"\xff"])
).map(b"".join)
byte_texts = st.lists(repetitive_bytes | st.binary(max_size=80), min_size=1, max_size=6)


def expected_spans(texts: dict, window: int) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[pos : pos + window] for pos in range(len(data) - window + 1)]
        duplicate_mask = bytearray(len(data))
        for pos, content in enumerate(windows):
            if content in seen:
                duplicate_mask[pos : pos + window] = b"x" * window
        seen.update(windows)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


@settings(deadline=None, database=None)
@given(byte_texts)
def test_suffix_arrays_are_sorted(texts):
    data, offsets = unpack_binary_array(pa.array(texts))
    expected = [
        offset + pos
        for text, offset in zip(texts, offsets)
        for _, pos in sorted((text[pos:], pos) for pos in range(len(text)))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == expected


@settings(deadline=None, database=None)
@given(byte_texts, st.integers(8, 14))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length
):
    positions, anchor_by_window = [], {}
    for segments in iter_anchor_segments(
        *unpack_binary_array(pa.array(texts)), 14, anchor_length
    ):
        for row_idx, start, n_windows, anchor_key in zip(*segments):
            for pos in range(start, start + n_windows):
                positions.append((row_idx, pos))
                assert (
                    anchor_by_window.setdefault(
                        texts[row_idx][pos : pos + 14], anchor_key
                    )
                    == anchor_key
                )
    assert positions == [
        (row_idx, pos)
        for row_idx, text in enumerate(texts)
        for pos in range(len(text) - 13)
    ]


@pytest.mark.parametrize("window, bucket_pieces", [(50, 32), (20, 2)])
def test_spans_match_brute_force(spark, monkeypatch, window, bucket_pieces):
    monkeypatch.setattr(suffix_dedup, "BUCKET_PIECES", bucket_pieces)
    rng = random.Random(window)
    passage = generate_random_text(rng, 15)
    long_text = generate_random_text(rng, 30_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 300),
        "a" * 49,
        "a" * 50,
    ]
    texts += [
        f"{generate_random_text(rng, 6, 'ab')} {passage} {generate_random_text(rng, 6, 'ab')}"
        for _ in range(150)
    ]
    texts += [
        f"{line} {generate_random_text(rng, 20)} {line}"
        for line in [generate_random_text(rng, 30)] * 2
    ]
    texts += ["".join(rng.choices(["a" * 9, "b", "ab" * 7], k=40)) for _ in range(40)]
    rng.shuffle(texts)
    spans_df = suffix_dedup.find_duplicate_spans(documents(spark, texts), window)
    expected = expected_spans(dict(enumerate(texts)), window)
    assert dict(spans_df.collect()) == {
        doc_id: spans for doc_id, spans in expected.items() if spans
    }


@pytest.mark.parametrize("window, hot_slot_pieces", [(50, 20), (20, 0), (8, 20)])
def test_spans_match_brute_force_with_skewed_anchors_and_edge_cases(
    spark, monkeypatch, window, hot_slot_pieces
):
    monkeypatch.setattr(suffix_dedup, "HOT_SLOT_PIECES", hot_slot_pieces)
    monkeypatch.setattr(suffix_dedup, "BUCKET_PIECES", 3)
    rng = random.Random(window)
    passage = generate_random_text(rng, 15)
    texts = [
        f"{generate_random_text(rng, 6, 'ab')} {passage} {generate_random_text(rng, 6, 'ab')}"
        for _ in range(150)
    ]
    texts += [*ODD_TEXTS, *ODD_TEXTS, None, "", "a" * 300, "a" * 200]
    records = [*enumerate(texts), (0, texts[0]), (1, "shorter"), (None, passage)]
    docs = spark.createDataFrame(records, "doc_id long, text string")
    spans_df = suffix_dedup.find_duplicate_spans(docs, window)
    expected = expected_spans(dict(enumerate(texts)), window)
    assert dict(spans_df.collect()) == {
        doc_id: spans for doc_id, spans in expected.items() if spans
    }


def test_skewed_bucket_is_not_processed_in_a_single_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT_SLOT_PIECES", 50)
    rng = random.Random(1)
    line = generate_random_text(rng, 15)
    records = [
        (doc_id, 0, f"{generate_random_text(rng, 15)} {line}".encode())
        for doc_id in range(200)
    ]
    passages = spark.createDataFrame(records, "doc_id long, start long, text binary")
    non_skewed_df, skewed_df = suffix_dedup._split_passages(passages, 50, 24)
    assert (
        max(count for _, count in non_skewed_df.groupBy("anchor").count().collect())
        <= 50
    )
    assert not skewed_df.isEmpty()
    assert skewed_df.join(non_skewed_df, "anchor").isEmpty()


def test_segments_are_shuffled_only_once(spark):
    rng = random.Random(2)
    chunks = [generate_random_text(rng, 100) for _ in range(2_000)]
    # Chunks appear in two texts, so nearly every byte ends up in a shuffled segment.
    texts = [" ".join(chunks[pos : pos + 40]) for pos in range(0, len(chunks), 20)]
    with counting_work(spark) as metrics:
        suffix_dedup.find_duplicate_spans(documents(spark, texts))
    # Segments alone are about 6x the input size; keys, positions and passages add nearly as much.
    assert 0 < metrics["bytes_shuffled"] < 13 * sum(map(len, texts))


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = generate_random_text(random.Random(0), 20)
    # The two accented letters share their first UTF-8 byte, so the span ends mid-character.
    docs = add_edge_cases(
        documents(spark, [f"{passage}é", f"new:{passage}èz", None]), "spans", "row"
    )
    cleaned_df = suffix_dedup.remove_repeated_spans(docs)
    assert cleaned_df.columns == docs.columns
    assert sorted(cleaned_df.collect()) == [
        ("own", "own", 0, f"{passage}é"),
        ("own", "own", 0, f"{passage}é"),
        ("own", "own", 1, "new:z"),
        ("own", "own", 2, None),
    ]


def test_empty_table(spark):
    assert suffix_dedup.remove_repeated_spans(documents(spark, [])).isEmpty()


def test_query_reports_removal_statistics(spark, data_dir, duck):
    texts = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    rows_by_id = index_by_key(queries.repeated_bytes(spark, data_dir))
    assert rows_by_id.keys() == texts.keys()
    for doc_id, spans in expected_spans(texts, 50).items():
        data = texts[doc_id].encode()
        retained_bytes = bytearray(data)
        for start, end in reversed(spans):
            del retained_bytes[start:end]
        digest = hashlib.sha256(retained_bytes).hexdigest()
        assert rows_by_id[doc_id] == (
            doc_id,
            len(data),
            len(data) - len(retained_bytes),
            len(spans),
            digest,
        )
