"""Tests that approximate queries stay within their error bounds."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right

from tests.support import collect_rows, table
from tripleloom.graph import queries as graph
from tripleloom.literature import queries as literature
from tripleloom.literature import sql as literature_sql
from tripleloom.lookup import queries as lookup
from tripleloom.lookup import sql as lookup_sql


def is_near(estimate: int, count: int, share: float = 0.05) -> bool:
    return abs(estimate - count) <= max(2, share * count)


def test_approx_class_reach(spark, data_dir, duck):
    counts = {
        row[:2]: row[2:]
        for row in duck.sql(literature_sql.EXACT_CLASS_REACH).fetchall()
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(literature.approx_class_reach(spark, data_dir))
    }
    assert estimates.keys() == counts.keys()
    assert all(all(map(is_near, estimates[key], counts[key])) for key in counts)


def test_latency_quantiles(spark, data_dir, duck):
    groups = {
        row[:2]: sorted(row[2])
        for row in duck.sql(lookup_sql.DAILY_LATENCIES).fetchall()
    }
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(lookup.lookup_latency_quantiles(spark, data_dir))
    }
    assert actual.keys() == groups.keys()
    for key, latencies in groups.items():
        count, *quantiles = actual[key]
        assert count == len(latencies)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in latencies
            assert bisect_left(latencies, value) <= (probability + 0.01) * count
            assert bisect_right(latencies, value) >= int((probability - 0.01) * count)
