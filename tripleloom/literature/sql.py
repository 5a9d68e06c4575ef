"""DuckDB SQL reference implementations of the literature queries."""

from tripleloom.sql import DESCRIPTIONS, ENRICHED, EX, MENTIONS, build_query

_COVERED = """
covered AS (
    SELECT DISTINCT publication, class_id FROM mention_pairs JOIN memberships USING (compound)
    WHERE is_direct
)"""

_SHARED = """
sized AS (SELECT *, count(*) OVER (PARTITION BY compound) AS n FROM mention_pairs),
shared AS (
    SELECT a.compound AS compound_a, b.compound AS compound_b, count(*) AS n_shared,
        a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b ON a.publication = b.publication AND a.compound < b.compound
    GROUP BY ALL HAVING count(*) >= 3
)"""

CLASS_LITERATURE_COUNTS = build_query(
    """
    SELECT class_id, class_name, count(DISTINCT compound) AS n_compounds,
        count(DISTINCT compound) FILTER (is_direct) AS n_direct,
        count(DISTINCT compound) FILTER (publication IS NOT NULL) AS n_mentioned,
        count(DISTINCT publication) AS n_publications
    FROM memberships LEFT JOIN mention_pairs USING (compound)
    LEFT JOIN class_terms ON chemont_id = class_id GROUP BY ALL
    """,
    ENRICHED,
)

TOP_COMPOUNDS_PER_CLASS = build_query(
    """
    SELECT class_id,
        row_number() OVER (PARTITION BY class_id ORDER BY count(*) DESC, compound)::INT AS place,
        compound, count(*) AS n_publications
    FROM memberships JOIN mention_pairs USING (compound)
    GROUP BY class_id, compound QUALIFY place <= 5
    """,
    ENRICHED,
)

CLASS_TREND_BY_YEAR = build_query(
    """
    SELECT class_id, pub_year, count(*) AS n_publications, count(*) / n_in_year AS year_share,
        (sum(count(*)) OVER (PARTITION BY class_id ORDER BY pub_year))::BIGINT AS n_cumulative
    FROM covered JOIN (
        SELECT publication, year(min(valid_date))::INT AS pub_year,
            count(*) OVER (PARTITION BY year(min(valid_date))) AS n_in_year
        FROM descriptions SEMI JOIN mention_pairs USING (publication)
        WHERE valid_date IS NOT NULL GROUP BY publication
    ) USING (publication) GROUP BY class_id, pub_year, n_in_year
    """,
    ENRICHED,
    DESCRIPTIONS,
    _COVERED,
)

CLASS_TOPIC_ASSOCIATION = build_query(
    """
    SELECT class_id, topic, n_both, n_class, n_topic,
        (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)) AS odds_ratio,
        n * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
    FROM (
        SELECT DISTINCT class_id, topic,
            count(*) OVER (PARTITION BY class_id, topic) AS n_both,
            count(DISTINCT publication) OVER (PARTITION BY class_id) AS n_class,
            count(DISTINCT publication) OVER (PARTITION BY topic) AS n_topic,
            count(DISTINCT publication) OVER () AS n,
            n_both::DOUBLE AS a, n_class - a AS b, n_topic - a AS c, n - a - b - c AS d
        FROM covered
        JOIN (SELECT DISTINCT publication, topic FROM descriptions WHERE topic IS NOT NULL)
        USING (publication)
    ) WHERE n_both >= 3
    """,
    ENRICHED,
    DESCRIPTIONS,
    _COVERED,
)

# Exact counts used to validate the approximate publication counts.
EXACT_CLASS_REACH = build_query(
    """
    SELECT DISTINCT class_id, release_name,
        count(DISTINCT publication) OVER (PARTITION BY class_id, release_name) AS n_publications,
        count(DISTINCT publication) OVER (PARTITION BY class_id ORDER BY release_name) AS n_so_far
    FROM memberships JOIN mentions USING (compound)
    """,
    ENRICHED,
)

COMPOUND_COMENTIONS = build_query(
    """
    SELECT *, n_shared * (SELECT count(DISTINCT publication) FROM mentions) / (n_a * n_b) AS lift
    FROM shared
    """,
    MENTIONS,
    _SHARED,
)

SIMILAR_COMPOUNDS = build_query(
    """
    SELECT compound_a, compound_b, n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
    FROM shared WHERE jaccard >= 0.5
    """,
    MENTIONS,
    _SHARED,
)

RANK_RELATED_COMPOUNDS = build_query(
    """
    SELECT node[2:] AS compound, base > 0 AS is_source, score
    FROM scores JOIN nodes USING (node)
    WHERE step = 20 AND node[1] = 'c' AND EXISTS (FROM sources)
    """,
    ENRICHED,
    """
    sources AS (SELECT 'c' || compound AS node FROM chosen SEMI JOIN mentions USING (compound)),
    edges AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY neighbour) AS degree FROM (
            SELECT 'c' || compound AS node, 'p' || publication AS neighbour FROM mention_pairs
            UNION ALL SELECT 'p' || publication, 'c' || compound FROM mention_pairs)
    ),
    nodes AS MATERIALIZED (
        SELECT DISTINCT node, (node IN (FROM sources))::INT / (SELECT count(*) FROM sources) AS base
        FROM edges
    ),
    scores(step, node, score) AS (
        SELECT 0, node, base FROM nodes
        UNION ALL
        SELECT step + 1, edges.node, 0.15 * base + 0.85 * sum(score / degree)
        FROM scores JOIN edges ON neighbour = scores.node JOIN nodes ON nodes.node = edges.node
        WHERE step < 20 GROUP BY step, edges.node, base
    )""",
)

CITATION_REACH = build_query(
    "FROM reached",
    DESCRIPTIONS,
    f"""
    reached(publication, distance, nearest_source) USING KEY (publication) AS (
        SELECT DISTINCT s, 0, s FROM descriptions WHERE type = '{EX}fabio/ReviewArticle'
        UNION ALL
        SELECT cited, distance + 1, min(nearest_source)
        FROM reached JOIN descriptions USING (publication)
        WHERE cited NOT IN (SELECT publication FROM recurring.reached) GROUP BY cited, distance
    )""",
)
