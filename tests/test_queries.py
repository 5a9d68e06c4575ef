"""Tests comparing each query that can be expressed in SQL with its reference SQL."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, duckdb_over, write_tables
from tripleloom.catalog import queries as catalog
from tripleloom.catalog import sql as catalog_sql
from tripleloom.classes import queries as classes
from tripleloom.classes import sql as classes_sql
from tripleloom.graph import queries as graph
from tripleloom.graph import sql as graph_sql
from tripleloom.literature import queries as literature
from tripleloom.literature import sql as literature_sql
from tripleloom.lookup import queries as lookup
from tripleloom.lookup import sql as lookup_sql
from tripleloom.plans import queries as plans
from tripleloom.plans import sql as plans_sql
from tripleloom.sinks import queries as sinks
from tripleloom.sinks import sql as sinks_sql
from tripleloom.sources import queries as sources
from tripleloom.sources import sql as sources_sql

MODULES = [
    (catalog, catalog_sql),
    (classes, classes_sql),
    (graph, graph_sql),
    (literature, literature_sql),
    (lookup, lookup_sql),
    (plans, plans_sql),
    (sinks, sinks_sql),
]
# Each reference SQL constant is named after its query function, in uppercase.
QUERIES_WITH_SQL = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query) and name.islower() and hasattr(sql_module, name.upper())
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_every_malformed_statement_is_reported_with_reason(spark, data_dir, duck):
    report_df = (
        sources.report_broken_statements(spark, data_dir)
        .filter("reason != ''")
        .drop("reason")
    )
    assert (
        assert_matches_sql(report_df, duck, sources_sql.MALFORMED_STATEMENT_LOCATIONS)
        > 0
    )
