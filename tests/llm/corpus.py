"""Small synthetic corpora and reference implementations for tests."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
}

# Edge-case texts shared by the operator tests.
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two words",
    "two\n\nwords ",
    "É é É İ ß",
    "\x00 \x1c\x1f \x85",
    "日本語のテキスト🙂" * 12,
    "a" * 500,
    "ab " * 300,
]


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate random words. Separate calls are unlikely to share a long substring."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(len(words) == 1, 1)
        ).split()
    return " ".join(words)


def documents(spark, texts, partitions: int = 3):
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.repartition(partitions)


def add_edge_cases(docs, *conflicting_columns: str):
    """Add a duplicate of document 0, a null-ID row and columns for testing name collisions."""
    first_doc_df = docs.filter("doc_id = 0")
    df = docs.union(first_doc_df).union(first_doc_df.selectExpr("NULL", "text"))
    return df.selectExpr(*[f"'own' AS `{name}`" for name in conflicting_columns], "*")


def index_by_key(df, key: str = "doc_id") -> dict:
    """Collect a DataFrame into a dict of rows indexed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, n: int) -> set[tuple[str, ...]]:
    """Return the distinct ``n``-word shingles of ``text``."""
    words = split_words(lower(text))
    return {
        tuple(words[pos : pos + n])
        for pos in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets: dict, threshold_pct: int) -> set[tuple]:
    """Compare all pairs and return those meeting the Jaccard threshold, larger key first."""
    return {
        (b, a)
        for a, b in combinations(sorted(shingle_sets), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    }


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
