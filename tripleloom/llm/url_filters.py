"""Allow or block pages based on URL rules and host reputation in the link graph.

Trust propagates forward along links from trusted hosts, as in Gyongyi et al., "Combating Web Spam
with TrustRank" (2004). Distrust propagates backward from blocked hosts, as in Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank" (2006). Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    length,
    lit,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tripleloom.llm.tables import store
from tripleloom.operators.joins import repeated_join, spread_join
from tripleloom.workspace import LoopState, materialize_lookup_table

# Hostname keywords that indicate a gambling, pharmacy, adult, advertising or spam site.
BLOCKED_WORDS = tuple(
    "ads adult bets betting casino pills poker porn slots spam viagra xxx".split()
)
# Common subdomain prefixes under which a site serves its own pages.
_SERVICE_PREFIX = r"^(?:www|m|mobile|amp|blog)\.(?=[^.]+\.)"
_LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
_STEPS_PER_TABLE = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and blocking threshold. Each seed has a weight of 1."""

    damping: float = 0.85
    iterations: int = 10
    min_distrust: float = 0.01
    blocked_words: tuple[str, ...] = BLOCKED_WORDS


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``host``, ``path`` and ``verdict`` from a small list of rules."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rows = spark.range(1).select(explode(rules_array).alias("rule"))
    return rows.select(*[col("rule")[i] for i in range(3)]).toDF(
        "host", "path", "verdict"
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``page_id``, ``url`` and ``html``.

    ``host`` starts after the first ``://`` and ``path`` ends at any ``?`` or ``#``; both are empty
    if the URL is null or has no ``://``. A rule from `create_rules_table` matches its host and all
    subdomains by path prefix. The longest match wins and is reported in ``rule``; ties prefer the
    longer host, then block. Rules containing a null never match.

    A page with no matching rule is blocked if its host's ``distrust`` exceeds both its ``trust``
    and ``config.min_distrust``. A host is a trusted or blocked seed if rules allow or block most of
    its pages, respectively. A host whose name contains a blocked word is always a blocked seed.
    """
    url = coalesce("url", lit(""))
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        linked_hosts.alias("linked"),
    )
    parsed_urls = store(parsed_urls, "urls")
    pages_with_rules = _with_matching_rule(parsed_urls.drop("linked"), rules)
    reputation = compute_host_reputation(
        _host_edges(parsed_urls), _select_seed_hosts(pages_with_rules, config), config
    )
    is_distrusted = col("distrust") > greatest("trust", lit(config.min_distrust))
    return (
        spread_join(
            pages_with_rules,
            materialize_lookup_table(reputation, "standing"),
            "host",
            "left",
        )
        .fillna(0.0, ["trust", "distrust"])
        .withColumn(
            "verdict", nvl("verdict", when(is_distrusted, "block").otherwise("allow"))
        )
        .select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
    )


def compute_host_reputation(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each reached ``host`` with personalised PageRank.

    ``edges`` holds distinct directed edges from ``source`` to ``target``. ``seeds`` has a ``host``
    and a ``trusted`` flag. Both scores propagate in the same joins. Score that reaches a dangling
    node is not redistributed.
    """

    def make_node(trusted: Column, host_col: str) -> Column:
        return struct(trusted.alias("trusted"), col(host_col).alias("host"))

    forward, backward = lit(True), lit(False)
    graph = edges.select(
        make_node(forward, "source"), make_node(forward, "target")
    ).toDF("node", "next")
    graph = graph.union(
        edges.select(make_node(backward, "target"), make_node(backward, "source"))
    )
    degrees = store(graph.groupBy("node").agg(count("*").alias("degree")), "degrees")
    transitions = spread_join(graph, degrees, "node")
    transitions = spread_join(
        transitions, degrees.toDF("next", "next_degree"), "next", "left"
    ).fillna(1)
    seed_nodes = seeds.select(make_node(col("trusted"), "host").alias("node"))
    restarts = seed_nodes.join(degrees, "node", "left").fillna(1)
    restarts = store(restarts.withColumn("score", lit(1 - config.damping)), "restarts")

    state = LoopState("standing")
    scores = restarts
    score = col("score")
    with repeated_join(
        store(transitions, "steps"), "node", "degree"
    ) as join_transitions:
        for remaining_iterations in reversed(range(config.iterations)):
            contribution = config.damping * score / col("degree")
            contributions = restarts.union(
                join_transitions(scores).select("next", "next_degree", contribution)
            )
            scores = contributions.groupBy("node", "degree").agg(
                F.sum(score).alias("score")
            )
            if remaining_iterations % _STEPS_PER_TABLE == 0:
                scores = state.save(scores)
    return scores.groupBy("node.host").agg(
        F.sum(when(col("node.trusted"), score).otherwise(0.0)).alias("trust"),
        F.sum(when(col("node.trusted"), 0.0).otherwise(score)).alias("distrust"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_matching_rule(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict``. Domains join per host, not per page."""
    rule_name = concat("host", "path")
    precedence = array(length(rule_name), length("host")).alias("precedence")
    rules_by_domain = rules.dropna(subset=["host", "path", "verdict"]).select(
        _ascii_lower("host").alias("domain"),
        struct(precedence, "verdict", "path", rule_name.alias("name")).alias("rule"),
    )
    max_labels = (
        rules_by_domain.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = [
        substring_index("host", ".", -n_labels) for n_labels in range(1, max_labels + 1)
    ]
    rules_by_host = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("domain", explode(array_distinct(array(*domains))))
        .transform(
            spread_join, materialize_lookup_table(rules_by_domain, "rules"), "domain"
        )
        .groupBy("host")
        .agg(sort_array(collect_list("rule"), asc=False).alias("rules"))
    )
    best_match = get(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"])), 0
    )
    return (
        spread_join(
            parsed_urls,
            materialize_lookup_table(rules_by_host, "host-rules"),
            "host",
            "left",
        )
        .withColumns({"rule": best_match["name"], "verdict": best_match["verdict"]})
        .drop("rules")
    )


def _host_edges(parsed_urls: DataFrame) -> DataFrame:
    """Build host link edges, plus two-way edges between a site and aliases such as ``www.``."""
    host = col("host")
    base_host = regexp_replace("host", _SERVICE_PREFIX, "")
    edges = (
        parsed_urls.select(host.alias("source"), explode("linked").alias("target"))
        .withColumn("target", _ascii_lower("target"))
        .union(parsed_urls.select(host, base_host))
        .union(parsed_urls.select(base_host, host))
        .filter("source != target AND source != ''")
    )
    return store(edges.distinct(), "host-edges")


def _select_seed_hosts(
    pages_with_rules: DataFrame, config: PropagationConfig
) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    words_pattern = "|".join(map(re.escape, config.blocked_words)) or "(?!)"
    is_blocked = has_majority("block") | col("host").rlike(
        f"(?<![a-z])(?:{words_pattern})(?![a-z])"
    )
    is_trusted = (
        when(is_blocked, False).when(has_majority("allow"), True).alias("trusted")
    )
    return pages_with_rules.groupBy("host").agg(is_trusted).dropna()
