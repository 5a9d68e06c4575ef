"""DuckDB SQL equivalents of the class queries."""

from tripleloom.sql import CLASS_IRI, ENRICHED, EX, build_closure_cte, build_query

_HIERARCHY = f"""
steps AS (SELECT chemont_id AS source, unnest(is_a) AS target FROM class_terms),
{build_closure_cte("ancestors", "steps")}"""

_REPLACEMENTS = f"""
obsolete AS (SELECT chemont_id AS source, replaced_by AS target FROM class_terms WHERE is_obsolete),
{build_closure_cte("chains", "obsolete")}"""

_INFERRED = """
inferred AS (
    SELECT compound, class_id, is_direct, 0 AS distance FROM memberships
    UNION ALL SELECT compound, target, is_direct, distance
    FROM memberships JOIN ancestors ON source = class_id
)"""

CLASSIFY_COMPOUNDS = build_query(
    """
    SELECT cid, inchikey, coalesce(outcome, 'pending') AS outcome, direct_parent,
        alternative_parents
    FROM pairs LEFT JOIN outcomes USING (inchikey)
    """,
    ENRICHED,
)

WRITE_CLASS_GRAPHS = build_query(
    f"""
    SELECT release_name, graph_name,
        '<{EX}compound/' || cid || '> <{EX}rdf/type> <' || {CLASS_IRI} || '> .' AS line_text
    FROM (SELECT DISTINCT release_name, cid, inchikey FROM links JOIN mentions USING (compound))
    JOIN parents USING (inchikey)
    """,
    ENRICHED,
)

CLASSIFICATION_COVERAGE = build_query(
    """
    SELECT release_name, count(DISTINCT compound) AS n_mentioned,
        count(DISTINCT compound) FILTER (inchikey IS NOT NULL) AS n_linked,
        count(DISTINCT compound) FILTER (outcome IS NOT NULL) AS n_asked,
        count(DISTINCT compound) FILTER (outcome = 'ok') AS n_answered,
        count(DISTINCT compound) FILTER (direct_parent IS NOT NULL) AS n_direct,
        n_direct / n_mentioned AS coverage
    FROM mentions LEFT JOIN links USING (compound) LEFT JOIN outcomes USING (inchikey)
    GROUP BY release_name
    """,
    ENRICHED,
)

CLASS_COOCCURRENCE = build_query(
    """
    SELECT one.class_id, other.class_id AS other_class_id, count(*) AS n_both,
        n_both / one.n AS confidence,
        confidence / (other.n / (SELECT count(DISTINCT compound) FROM memberships)) AS lift
    FROM sized one JOIN sized other
        ON one.compound = other.compound AND one.class_id <> other.class_id
    GROUP BY one.class_id, other.class_id, one.n, other.n HAVING count(*) >= 5
    """,
    ENRICHED,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY class_id) AS n FROM memberships)",
)

CLASS_ANCESTORS = build_query(
    "SELECT source AS class_id, target AS ancestor_id, distance FROM ancestors",
    _HIERARCHY,
)

INFER_MEMBERSHIPS = build_query(
    "SELECT compound, class_id, min(distance) AS distance FROM inferred GROUP BY ALL",
    ENRICHED,
    _HIERARCHY,
    _INFERRED,
)

MOST_SPECIFIC_CLASSES = build_query(
    """
    SELECT * FROM memberships own WHERE NOT EXISTS (
        FROM memberships other JOIN ancestors ON source = other.class_id
        WHERE other.compound = own.compound AND target = own.class_id
            AND (target, source) NOT IN (SELECT (source, target) FROM ancestors)
    )
    """,
    ENRICHED,
    _HIERARCHY,
)

CLASS_ROLLUP = build_query(
    """
    SELECT chemont_id AS class_id, count(DISTINCT compound) FILTER (distance = 0) AS n_own,
        count(DISTINCT compound) AS n_compounds, count(DISTINCT publication) AS n_publications
    FROM class_terms LEFT JOIN inferred ON inferred.class_id = chemont_id AND is_direct
    LEFT JOIN mention_pairs USING (compound) GROUP BY chemont_id
    """,
    ENRICHED,
    _HIERARCHY,
    _INFERRED,
)

REPLACE_OBSOLETE_CLASSES = build_query(
    """
    SELECT compound, class_id AS old_class_id, target AS new_class_id, distance AS hops, EXISTS (
        FROM memberships held WHERE held.compound = own.compound AND held.class_id = target
    ) AS already_member
    FROM memberships own LEFT JOIN (
        FROM chains WHERE target IN (SELECT chemont_id FROM class_terms WHERE NOT is_obsolete)
    ) ON source = class_id
    WHERE class_id IN (SELECT source FROM obsolete)
    """,
    ENRICHED,
    _REPLACEMENTS,
)

AUDIT_CLASS_IDS = build_query(
    """
    SELECT class_id, if(is_obsolete, 'obsolete', 'unknown') AS finding,
        count(DISTINCT inchikey) FILTER (graph_name = 'direct_parent') AS n_direct,
        count(DISTINCT inchikey) FILTER (graph_name = 'alternative_parents') AS n_alternative,
        min(inchikey) AS example_key
    FROM parents LEFT JOIN class_terms ON chemont_id = class_id
    WHERE is_obsolete IS NOT false GROUP BY ALL
    """,
    ENRICHED,
)

AUDIT_ONTOLOGY = build_query(
    """
    SELECT source AS class_id, 'unknown_parent' AS finding FROM steps
    WHERE target NOT IN (SELECT chemont_id FROM class_terms)
    UNION SELECT source, 'obsolete_parent' FROM steps
    WHERE target IN (SELECT source FROM obsolete) AND source NOT IN (SELECT source FROM obsolete)
    UNION SELECT source, 'cycle' FROM steps WHERE source = target
    UNION SELECT up.source, 'cycle'
    FROM ancestors up JOIN ancestors down ON down.source = up.target AND down.target = up.source
    UNION SELECT source, 'no_successor' FROM obsolete ANTI JOIN (
        FROM chains JOIN class_terms ON chemont_id = target AND NOT is_obsolete) USING (source)
    UNION SELECT chemont_id, 'unnamed' FROM class_terms WHERE class_name IS NULL
    UNION SELECT one.chemont_id, 'shared_name' FROM class_terms one JOIN class_terms other
        ON other.class_name = one.class_name AND other.chemont_id <> one.chemont_id
    """,
    _HIERARCHY,
    _REPLACEMENTS,
)
