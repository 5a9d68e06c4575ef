"""Report keys that are pending, failed, reclassified, or classifiable from a stereoisomer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    struct,
    translate,
)

from tripleloom.functions.identifiers import skeleton
from tripleloom.functions.replies import NOT_FOUND, OK
from tripleloom.lookup.attempts import (
    ATTEMPT_ORDER,
    EXHAUSTED,
    PENDING,
    distinct_attempts,
)
from tripleloom.operators.bipartite import count_distinct_targets
from tripleloom.operators.joins import spread_join
from tripleloom.operators.ordered import number_runs, scan
from tripleloom.sinks.text import write_lines
from tripleloom.workspace import materialize, run_in_parallel


def build_backlog(
    links: DataFrame, mention_pairs: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Rank pending and exhausted keys of mentioned compounds by descending ``n_publications``."""
    outcome = coalesce("outcome", lit(PENDING))
    unresolved_links = (
        spread_join(links.select("inchikey", "compound"), outcomes, "inchikey", "left")
        .filter(outcome.isin(PENDING, EXHAUSTED))
        .select(
            "inchikey",
            "compound",
            outcome.alias("outcome"),
            coalesce("tries", lit(0)).alias("tries"),
        )
        .distinct()
    )
    materialized_links, mentions = run_in_parallel(
        links.sparkSession,
        lambda: materialize(unresolved_links, "open-links"),
        lambda: materialize(
            mention_pairs.select("compound", "publication"), "mention-pairs"
        ),
    )
    publication_counts = count_distinct_targets(
        materialized_links.select("inchikey", "compound"), mentions, "n_publications"
    )
    backlog = (
        materialized_links.drop("compound")
        .distinct()
        .join(publication_counts, "inchikey")
    )
    sort_order = [desc("n_publications"), "inchikey"]
    return scan(backlog, [], sort_order, sums={"queue_position": lit(1)})


def write_failed_ids(pairs: DataFrame, outcomes: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one line per (cid, inchikey) that is not found or exhausted.

    Each line has the tab-separated fields cid, inchikey, outcome and the last attempt's error text.
    """
    failed = outcomes.filter(col("outcome").isin(NOT_FOUND, EXHAUSTED))
    fields = [
        translate(coalesce(name, lit("")), "\t\n\r", "   ")
        for name in ("cid", "inchikey", "outcome", "error_text")
    ]
    write_lines(
        spread_join(pairs, failed, "inchikey"), concat_ws("\t", *fields), folder
    )


def direct_parent_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each key's direct parent from its successful responses."""
    successes = (
        distinct_attempts(log, "direct_parent").filter(col("kind") == OK).drop("kind")
    )
    versions = materialize(
        number_runs(
            successes, ["inchikey"], ATTEMPT_ORDER, "direct_parent", "version_no"
        )
        .groupBy("inchikey", "version_no", "direct_parent")
        .agg(F.min("requested_at").alias("valid_from"), count("*").alias("n_attempts")),
        "versions",
    )
    version_no = col("version_no")
    end_times = versions.filter(version_no > 1).select(
        "inchikey",
        (version_no - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["inchikey", "version_no"], "left").select(
        "inchikey",
        version_no.cast("int"),
        "direct_parent",
        "valid_from",
        "valid_to",
        "n_attempts",
    )


def propose_parents_by_skeleton(links: DataFrame, answers: DataFrame) -> DataFrame:
    """Propose the most common direct parent among stereoisomers for each linked key without one."""
    key_skeleton = skeleton(col("inchikey")).alias("skeleton")
    classified = materialize(answers.filter(col("direct_parent").isNotNull()), "donors")
    votes = col("count")
    top_parents = (
        classified.groupBy(key_skeleton, "direct_parent")
        .count()
        .groupBy("skeleton")
        .agg(
            F.min(struct(-votes, "direct_parent"))["direct_parent"].alias(
                "direct_parent"
            ),
            F.max(votes).alias("n_votes"),
            F.sum(votes).alias("n_donors"),
        )
    )
    unclassified = (
        links.select("inchikey").distinct().join(classified, "inchikey", "left_anti")
    )
    return spread_join(
        unclassified.select("inchikey", key_skeleton), top_parents, "skeleton"
    ).drop("skeleton")
