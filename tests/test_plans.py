"""Tests that check the core jobs' physical plans for performance regressions."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tests.support import AS_IF_LARGE, assert_rows, settings, table
from tripleloom.classes import graphs
from tripleloom.classes.queries import classify_compounds, write_class_graphs
from tripleloom.graph.queries import (
    join_graph_pattern,
    links_of_interest,
    match_triple_patterns,
)
from tripleloom.literature.class_reports import rank_compounds_by_publications
from tripleloom.lookup.fetch import make_replay_service
from tripleloom.lookup.queries import lookup_outcomes
from tripleloom.operators.joins import repeated_join
from tripleloom.sources.ntriples import parse_ntriples
from tripleloom.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(spark, AS_IF_LARGE | {"spark.sql.maxMetadataStringLength": "9999"}):
        yield explain


def test_ntriples_are_parsed_without_shuffle_or_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(parse_ntriples(read_table(spark, data_dir, "mention_lines")).triples)
    assert not re.search("Exchange|Python|InArrow", plan)
    assert plan.count("regexp_replace(") == 1


def test_link_query_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    plan = plan_of(links_of_interest(spark, data_dir))
    assert re.search(r"PushedFilters: .*In\(p, .*SIO_000011", plan)
    assert "ReadSchema: struct<o:string,o_kind:string>" in plan


def test_triple_patterns_share_one_scan_per_table(spark, data_dir, plan_of):
    assert plan_of(match_triple_patterns(spark, data_dir)).count("FileScan") == 3


def test_lookup_outcomes_limits_attempts_and_drops_bodies_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(lookup_outcomes(spark, data_dir))
    assert re.search(r"WindowGroupLimit .*11, Partial", plan)
    assert not re.search("Exchange .*body", plan)


@pytest.mark.parametrize("query", [classify_compounds, join_graph_pattern])
def test_queries_use_equi_joins_without_forced_broadcast(
    spark, data_dir, plan_of, query
):
    assert not re.search("Broadcast|Cartesian|Python", plan_of(query(spark, data_dir)))


def test_compound_count_join_reuses_aggregation_partitioning(spark, plan_of):
    members_df = spark.range(9).selectExpr("id % 3 AS compound", "id AS class_id")
    mentions_df = spark.range(9).selectExpr("id % 4 AS compound", "id AS publication")
    plan = plan_of(rank_compounds_by_publications(members_df, mentions_df))
    assert len(re.findall("Exchange .*compound#", plan)) == 2


def test_replay_filters_keys_first_and_does_not_partition_by_body(
    spark, data_dir, plan_of
):
    attempts_df = read_table(spark, data_dir, "lookup_attempts")
    plan = plan_of(
        make_replay_service(attempts_df).context(
            table(spark, "inchikey string", [("K",)])
        )
    )
    assert not re.search("Exchange .*body", plan)
    assert re.search(r"(?s)WindowGroupLimit [^\n]*11, Partial.*LeftSemi", plan)


def test_repeated_join_shuffles_only_values_and_salts_skewed_node(spark, plan_of):
    edges_df = spark.range(90).selectExpr(
        "id AS target", "id % 2 AS node", "45 AS degree"
    )
    values_df = table(spark, "node long, degree int, value string", [(1, 45, "odd")])
    with repeated_join(edges_df, "node", "degree", edges_per_salt=5) as join:
        joined_df = join(values_df)
        assert plan_of(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_rows(
            joined_df.select("target", "value"),
            [(target, "odd") for target in range(1, 90, 2)],
        )
        assert joined_df.select(spark_partition_id()).distinct().count() > 1


def test_release_writes_use_partition_pruning(spark, data_dir, monkeypatch, plan_of):
    input_dfs = []
    original_write_graphs = graphs.write_graphs

    def write_graphs_spy(df: DataFrame, *args) -> None:
        input_dfs.append(df)
        original_write_graphs(df, *args)

    monkeypatch.setattr(graphs, "write_graphs", write_graphs_spy)
    write_class_graphs(spark, data_dir)
    assert re.search(
        r"PartitionFilters: \[[^]]*release_hash#\d+L = ", plan_of(input_dfs[0])
    )
