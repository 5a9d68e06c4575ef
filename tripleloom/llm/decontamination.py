"""Finding and removing benchmark text in training documents, with DataFrame functions alone.

Texts are normalised to words: A-Z is lower-cased, and every other ASCII character but letters and
digits separates. A *window* is ``n`` consecutive words of a benchmark item, or all words of a
shorter one. A document's word is *hit* if it lies in an occurrence of any window.

Items are rows of ``item_id`` and ``text``. One without words has no window. One without an id hits
words like any other but is not listed, and a repeated id is listed once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from tripleloom.llm.tables import (
    document_texts,
    select_texts,
    update_texts,
    exclude_documents,
)
from tripleloom.operators.columns import with_computed
from tripleloom.operators.joins import spread_join
from tripleloom.workspace import materialize

WINDOW_WORDS = 10
# The windows are broadcast while they would take no more memory than this.
BROADCAST_BYTES = 256 * 1024 * 1024

_LETTER = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_SEPARATOR = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]"
_WORD = f"{_LETTER}++"


def detect_contamination(
    docs: DataFrame, items: DataFrame, n: int = WINDOW_WORDS
) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, hit ``spans``, ``n_hit`` words and ``item_ids``.

    Spans count words from 0, from ``start`` to before ``end``. The ids are sorted as strings.
    """
    texts = document_texts(docs)
    windows = _build_item_windows(items, n)
    hits = _find_window_matches(texts, windows)
    item_ids = (
        spread_join(hits.select("doc_id", "window").distinct(), windows, "window")
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        texts.select(
            "doc_id", regexp_count("text", lit(_WORD)).cast("long").alias("n_words")
        )
        .join(_merge_match_spans(hits).join(item_ids, "doc_id"), "doc_id", "left")
        .fillna({"n_hit": 0})
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, n: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which no word is hit, nor in another row with their id."""
    hits = _find_window_matches(select_texts(docs), _build_item_windows(items, n))
    return exclude_documents(docs, hits.select("doc_id").distinct())


def remove_contaminated_spans(
    docs: DataFrame, items: DataFrame, n: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without each hit word and the separators after it. All other text stays as it is."""
    spans = _merge_match_spans(
        _find_window_matches(document_texts(docs), _build_item_windows(items, n))
    )
    words = regexp_extract_all("text", lit(f"{_WORD}{_SEPARATOR}*+"), 0)
    kept = F.filter(
        words,
        lambda _, no: ~exists(
            "spans", lambda span: no.between(span.start, span.end - 1)
        ),
    )
    lead = regexp_extract("text", f"^{_SEPARATOR}*+", 0)
    return update_texts(docs, spans, concat(lead, array_join(kept, "")))


def _tokenize(rows: DataFrame) -> DataFrame:
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowered, lit(_WORD), 0)
    return with_computed(rows, "words", words).drop("text")


def _explode_window_starts(length: Column) -> Column:
    last = F.size("words") - length
    return explode(when((last >= 0) & (length > 0), sequence(lit(0), last)))


def _window_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _window_hash(longest: int) -> Column:
    """A hash of the window's words that copies none of them."""
    start, length = col("start"), col("length")
    return xxhash64(
        *[when(length > no, get("words", start + no)) for no in range(longest)]
    )


def _build_item_windows(items: DataFrame, n: int) -> DataFrame:
    """Each ``item_id`` and ``window`` of it, with its ``length`` in words and its ``hash``."""
    windows = (
        _tokenize(items.select(col("item_id").cast("string"), "text"))
        .withColumn("length", least(F.size("words"), lit(n)))
        .withColumn("start", _explode_window_starts(col("length")))
        .select(
            "item_id",
            "length",
            _window_text().alias("window"),
            _window_hash(n).alias("hash"),
        )
    )
    return materialize(windows.distinct(), "windows")


def _find_window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """The ``doc_id``, ``start``, ``length`` and ``window`` of each occurrence of a window.

    The scan looks each position's hash up in the broadcast set, and compares words only on a match.
    A set too large for that is joined by a shuffle.
    """
    memory = F.sum(octet_length("window") + 64).alias("memory")
    sizes = windows.groupBy("length").agg(memory).collect()
    lengths = sorted(size.length for size in sizes) or [1]
    positions = (
        _tokenize(texts)
        .withColumn("length", explode(lit(lengths)))
        .withColumn("start", _explode_window_starts(col("length")))
    )
    known = windows.select("hash", "window").distinct()
    if sum(size.memory for size in sizes) <= BROADCAST_BYTES:
        # As an equality, the comparison would become a join key and be built for every position.
        verified = array_contains(array("window"), _window_text())
        hashed = positions.withColumn("hash", _window_hash(lengths[-1]))
        hits = hashed.join(broadcast(known), "hash").filter(verified)
    else:
        spelled = positions.select(
            "doc_id", "start", "length", _window_text().alias("window")
        )
        hits = spread_join(spelled, known, "window", "left_semi")
    return materialize(hits.select("doc_id", "start", "length", "window"), "hits")


def _merge_match_spans(hits: DataFrame) -> DataFrame:
    """The maximal ``spans`` that the hits of each ``doc_id`` cover, and their ``n_hit`` words."""
    start, end = col("start"), col("end")
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        hits.select("doc_id", start, (start + col("length")).alias("end"))
        .withColumn("opens", start > reach)
        .withColumn("span", count_if("opens").over(in_order))
        .groupBy("doc_id", "span")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct(start, end))).alias("spans"),
            F.sum(end - start).alias("n_hit"),
        )
    )
