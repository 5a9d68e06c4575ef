"""Derive compound class memberships by joining lookup service results on InChIKey."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from tripleloom.functions.replies import OK
from tripleloom.lookup.attempts import PARENTS, PENDING
from tripleloom.operators.bipartite import BipartiteGraph
from tripleloom.operators.joins import spread_join
from tripleloom.operators.overlap import named_overlapping_pairs


def join_lookup_outcomes(pairs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each (cid, inchikey) pair to its lookup outcome and parent classes.

    Keys that have not been looked up are marked as pending.
    """
    return spread_join(pairs, outcomes, "inchikey", "left").select(
        "cid", "inchikey", coalesce("outcome", lit(PENDING)).alias("outcome"), *PARENTS
    )


def memberships(links: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return the distinct (``compound``, ``class_id``) pairs from the parent class columns.

    ``is_direct`` is true if any of the compound's keys has the class as its direct parent.
    """
    classes = array("direct_parent")
    if "alternative_parents" in classifications.columns:
        classes = concat(classes, coalesce("alternative_parents", array()))
    class_id = col("class_id")
    return (
        spread_join(links.select("compound", "inchikey"), classifications, "inchikey")
        .select("compound", "direct_parent", explode(classes).alias("class_id"))
        .filter(class_id.isNotNull())
        .groupBy("compound", "class_id")
        .agg(bool_or(class_id.eqNullSafe(col("direct_parent"))).alias("is_direct"))
    )


def superclasses(links: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return the distinct (``compound``, ``superclass``) pairs across each compound's keys."""
    non_null_df = classifications.filter(col("superclass").isNotNull())
    return (
        spread_join(links, non_null_df, "inchikey")
        .select("compound", "superclass")
        .distinct()
    )


def coverage(mentions: DataFrame, links: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Count the mentioned compounds that reach each classification stage, per release."""
    stages = {
        "n_linked": lit(True),
        "n_asked": col("outcome").isNotNull(),
        "n_answered": col("outcome") == OK,
        "n_direct": col("direct_parent").isNotNull(),
    }
    stage_flags = (
        spread_join(links, outcomes, "inchikey", "left")
        .groupBy("compound")
        .agg(*[bool_or(condition).alias(name) for name, condition in stages.items()])
    )
    mentioned = mentions.select("release_name", "compound").distinct()
    return (
        mentioned.join(stage_flags, "compound", "left")
        .groupBy("release_name")
        .agg(
            count("*").alias("n_mentioned"),
            *[count_if(name).alias(name) for name in stages],
        )
        .withColumn("coverage", col("n_direct") / col("n_mentioned"))
    )


def mine_association_rules(
    class_members: DataFrame, min_compounds: int = 5
) -> DataFrame:
    """Mine association rules between classes that share at least ``min_compounds`` compounds.

    Each pair of classes yields one rule per direction, with its confidence and lift.
    """
    graph = BipartiteGraph.of(class_members, group="compound", member="class_id")
    n_compounds = graph.groups.count()

    def build_rule(antecedent: str, consequent: str):
        confidence = col("n_shared") / col(f"n_{antecedent}")
        lift = (
            col("n_shared")
            * float(n_compounds)
            / (col("n_a").cast("double") * col("n_b"))
        )
        return struct(
            col(f"member_{antecedent}").alias("class_id"),
            col(f"member_{consequent}").alias("other_class_id"),
            col("n_shared").alias("n_both"),
            confidence.alias("confidence"),
            lift.alias("lift"),
        )

    rules = array(build_rule("a", "b"), build_rule("b", "a"))
    return named_overlapping_pairs(graph, min_compounds).select(inline(rules))
