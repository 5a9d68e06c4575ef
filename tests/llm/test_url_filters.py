"""Tests for rule-based URL filtering with a fallback to link-graph host reputation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import index_by_key
from tripleloom.llm import queries
from tripleloom.llm.url_filters import (
    PropagationConfig,
    filter_urls,
    compute_host_reputation,
    create_rules_table,
)

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
URLS = {
    "https://A.Example.ORG/es/1?x=/#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://x.com/de": ("x.com", "/de", None, "allow"),
    "http://x.org?to=http://y.com/de/": ("x.org", "", None, "allow"),
    "http://É.com:80/de/\nx": ("É.com:80", "/de/\nx", None, "allow"),
    "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
    "http://alphabets.net/": ("alphabets.net", "/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_applies_longest_matching_rule_to_every_row(spark):
    pages = create_pages_df(spark, [(url, None) for url in URLS]).selectExpr(
        "*", "1 host", "2 verdict"
    )
    rules = create_rules_table(
        spark, [*queries.URL_RULES, ("com", "/de/", "allow"), (None, "/", "block")]
    )
    verdicts_df = filter_urls(
        pages.union(pages), rules, PropagationConfig(iterations=1)
    )
    expected = [
        (page_id, *outcome)
        for page_id, outcome in enumerate(URLS.values())
        for _ in range(2)
    ]
    assert sorted(verdicts_df.drop("trust", "distrust").collect()) == expected


def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good.org": ["Forum.net", "cited.net"],
        "bad.net": ["victim.net"],
        "farm.net": ["bad.net"],
        "feeder.net": ["farm.net"],
        "forum.net": ["bad.net"],
        **dict.fromkeys(["victim.net", "cited.net", "www.farm.net", "alone.net"], []),
    }
    pages = [
        (
            f"http://{host}/",
            "".join(
                f"<A class=x HREF='//{target}/p'><a href=/q>" for target in targets
            ),
        )
        for host, targets in outlinks.items()
    ]
    pages += [
        (f"http://shill{i}.net/", '<a href="https://bad.net">' * 9999) for i in range(2)
    ]
    rules = create_rules_table(
        spark, [("good.org", "/", "allow"), ("bad.net", "/", "block")]
    )
    rows_by_host = index_by_key(
        filter_urls(create_pages_df(spark, pages), rules), "host"
    )
    allowed_hosts = {
        host for host, row in rows_by_host.items() if row.verdict == "allow"
    }
    assert allowed_hosts == {
        "good.org",
        "forum.net",
        "victim.net",
        "cited.net",
        "alone.net",
    }


def test_host_reputation_matches_power_iteration(spark):
    rng = random.Random(5)
    adjacency = np.zeros((20, 20))
    edges = {tuple(rng.sample(range(20), 2)) for _ in range(50)}
    adjacency[*zip(*edges)] = 1
    reputation_df = compute_host_reputation(
        spark.createDataFrame(list(edges), "source long, target long"),
        spark.createDataFrame(
            [(0, True), (1, True), (2, False)], "host long, trusted boolean"
        ),
        PropagationConfig(iterations=7),
    )
    rows_by_host = index_by_key(reputation_df, "host")
    for score_col, link_matrix, seeds in (
        ("trust", adjacency, [0, 1]),
        ("distrust", adjacency.T, [2]),
    ):
        scores = restart = 0.15 * np.isin(range(20), seeds)
        for _ in range(7):
            scores = (
                restart
                + 0.85 * (scores / np.maximum(link_matrix.sum(axis=1), 1)) @ link_matrix
            )
        assert [
            rows_by_host[host][score_col] if host in rows_by_host else 0
            for host in range(20)
        ] == pytest.approx(scores)


def test_empty_tables(spark):
    assert filter_urls(
        create_pages_df(spark, []), create_rules_table(spark, [])
    ).isEmpty()


def test_query_returns_verdict_for_every_page(spark, data_dir, duck):
    counts = dict(
        queries.url_verdicts(spark, data_dir).groupBy("verdict").count().collect()
    )
    assert counts["allow"] + counts["block"] == len(duck.sql("FROM pages").fetchall())
