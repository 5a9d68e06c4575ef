"""DuckDB SQL queries for the models' training and evaluation data."""

from tripleloom.sql import ENRICHED, MENTIONS, build_query

KNOWN_SUPERCLASSES = build_query(
    """
    SELECT compound, min(superclass) AS known_class,
        known_class IS NOT NULL AND compound[-1] IN ('0', '1') AS held_out
    FROM mention_pairs LEFT JOIN links USING (compound) LEFT JOIN outcomes USING (inchikey)
    GROUP BY compound
    """,
    ENRICHED,
)

TRAINING_AND_LATER_MENTIONS = build_query(
    """
    SELECT publication, compound,
        min(release_name) < (SELECT max(release_name) FROM mention_triples) AS in_training
    FROM mentions GROUP BY publication, compound
    """,
    MENTIONS,
)

CLASS_PROFILES = build_query(
    "SELECT compound, list(class_id) AS classes FROM memberships GROUP BY compound",
    ENRICHED,
)
