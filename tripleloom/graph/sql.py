"""DuckDB SQL reference implementations of the graph queries."""

from tripleloom.sql import (
    DESCRIPTIONS,
    ENRICHED,
    EX,
    GRAPH,
    LINKS,
    MENTIONS,
    TRIPLE_COLUMNS,
    STORE,
    build_query,
)


def _sorted_set(value: str) -> str:
    return f"coalesce(list_sort(list_distinct(list({value}))), [])"


MENTIONED_OBJECTS = """
SELECT release_name, o, o_kind, count(*) AS n_rows, count(DISTINCT s) AS n_subjects
FROM mention_triples GROUP BY ALL
"""

LINKS_OF_INTEREST = build_query(
    f"""
    SELECT replace(o, '{EX}compound/', '') AS cid, replace(s, '{EX}inchikey/', '') AS inchikey,
        p, source_file
    FROM key_triples SEMI JOIN mentions USING (o, o_kind)
    WHERE p IN ('{EX}sio/SIO_000011', '{EX}sio/is-attribute-of')
    """,
    MENTIONS,
)

MATCH_TRIPLE_PATTERNS = build_query(
    f"""
    SELECT 'reviews' AS pattern_name, {TRIPLE_COLUMNS} FROM graph
    WHERE p = '{EX}rdf/type' AND o = '{EX}fabio/ReviewArticle' AND o_kind = 'iri'
    UNION SELECT 'about_compound', {TRIPLE_COLUMNS} FROM graph
    WHERE o = '{EX}compound/CID900000001' AND o_kind = 'iri'
    UNION SELECT 'placeholder', {TRIPLE_COLUMNS} FROM graph
    WHERE s = '{EX}inchikey/ZZZZZZZZZZZZZZ-ZZZZZZZZSA-N' AND p = '{EX}sio/SIO_000011'
    UNION SELECT 'self_citing', {TRIPLE_COLUMNS} FROM graph
    WHERE p = '{EX}cito/cites' AND o = s AND o_kind IN ('iri', 'bnode')
    """,
    GRAPH,
)

JOIN_GRAPH_PATTERN = build_query(
    f"""
    SELECT mention.s AS publication, mention.o AS compound, link.s AS key_iri
    FROM facts typed JOIN facts mention ON mention.s = typed.s JOIN facts link ON link.o = mention.o
    WHERE typed.p = '{EX}rdf/type' AND typed.o = '{EX}fabio/JournalArticle'
        AND mention.p = '{EX}cito/discusses' AND link.p = '{EX}sio/SIO_000011'
    """,
    GRAPH,
    "facts AS (SELECT DISTINCT s, p, o FROM graph WHERE o_kind = 'iri')",
)

JOIN_CYCLIC_PATTERN = build_query(
    f"""
    SELECT citation.s AS citing, citation.o AS cited, one.o AS compound
    FROM facts citation JOIN facts one ON one.s = citation.s
    JOIN facts other ON other.s = citation.o AND other.o = one.o
    WHERE citation.p = '{EX}cito/cites' AND one.p = '{EX}cito/discusses' AND other.p = one.p
    """,
    GRAPH,
    """
    facts AS (
        SELECT DISTINCT s, p, o FROM graph WHERE o_kind = 'iri' AND graph_name <> 'key_triples'
    )""",
)

JOIN_OPTIONAL_PATTERN = build_query(
    f"""
    SELECT mention.s AS review, mention.o AS compound, link.s AS key_iri
    FROM facts typed JOIN facts mention ON mention.s = typed.s
    LEFT JOIN (FROM facts WHERE p = '{EX}sio/SIO_000011') link ON link.o = mention.o
    WHERE typed.p = '{EX}rdf/type' AND typed.o = '{EX}fabio/ReviewArticle'
        AND mention.p = '{EX}cito/discusses'
        AND mention.s NOT IN (SELECT o FROM facts WHERE p = '{EX}cito/cites')
    """,
    GRAPH,
    "facts AS (SELECT DISTINCT s, p, o FROM graph WHERE o_kind = 'iri')",
)

CHARACTERISTIC_SETS = build_query(
    f"""
    SELECT predicates, count(*) AS n_subjects, sum(n_triples)::BIGINT AS n_triples,
        min(s) AS example_subject
    FROM (
        SELECT s, {_sorted_set("p")} AS predicates, count(DISTINCT ({TRIPLE_COLUMNS})) AS n_triples
        FROM graph GROUP BY s
    ) GROUP BY predicates
    """,
    GRAPH,
)

GRAPH_STATISTICS = build_query(
    f"""
    SELECT graph_name, is_total, if(is_total, '*', graph.p) AS p, count(*) AS n_rows,
        count(DISTINCT ({TRIPLE_COLUMNS})) AS n_triples, count(DISTINCT s) AS n_subjects,
        count(DISTINCT (o, o_kind, o_datatype, o_lang)) AS n_objects
    FROM (SELECT *, unnest([false, true]) AS is_total FROM graph) graph GROUP BY ALL
    """,
    GRAPH,
)

# Exact mention counts used to validate the frequent compound results.
MENTION_COUNTS = build_query(
    """
    SELECT release_name, compound, count(*) AS n_rows,
        (sum(count(*)) OVER (PARTITION BY release_name))::BIGINT AS n_in_release
    FROM mentions GROUP BY release_name, compound
    """,
    MENTIONS,
)

PUBLICATION_PROPERTY_TABLE = build_query(
    f"""
    SELECT publication, {_sorted_set("type")} AS type_iris,
        coalesce(min(title) FILTER (o_lang = 'en'), min(title)) AS title,
        min(valid_date) AS published_on, {_sorted_set("topic")} AS topics,
        count(DISTINCT cited) AS n_cited
    FROM descriptions WHERE NOT starts_with(s, '_:') GROUP BY publication
    """,
    DESCRIPTIONS,
)

TYPE_MENTIONED_PUBLICATIONS = build_query(
    f"""
    SELECT publication, {_sorted_set("o")} AS type_iris,
        count(*) FILTER (o = '{EX}fabio/JournalArticle') > 0 AS is_article,
        count(DISTINCT compound) AS n_compounds
    FROM file_mentions LEFT JOIN dumps ON s = publication AND p = '{EX}rdf/type'
        AND o_kind = 'iri' AND dataset = 'reference' AND dumps.age = 1
    WHERE file_mentions.age = 1 AND NOT starts_with(publication, '_:') GROUP BY publication
    """,
    STORE,
)

VALIDATE_PUBLICATIONS = build_query(
    f"""
    FROM (
        SELECT DISTINCT publication, 'undescribed' AS rule_name
        FROM mentions ANTI JOIN descriptions USING (publication)
        UNION ALL
        SELECT publication, unnest([
            CASE WHEN count(type) = 0 THEN 'no_type' END,
            CASE WHEN count(title) = 0 THEN 'no_title' END,
            CASE WHEN count(valid_date) = 0 THEN 'no_date' END,
            CASE WHEN bool_or(p = '{EX}dct/date' AND valid_date IS NULL) THEN 'bad_date' END,
            CASE WHEN count(DISTINCT valid_date) > 1 THEN 'many_dates' END,
            CASE WHEN bool_or(p = '{EX}cito/cites' AND o_kind <> 'iri') THEN 'bad_citation' END
        ]) FROM descriptions GROUP BY publication
    ) WHERE rule_name IS NOT NULL AND NOT starts_with(publication, '_:')
    """,
    MENTIONS,
    DESCRIPTIONS,
)

MENTION_RELEASE_DIFF = build_query(
    f"""
    SELECT release_name, previous_release, 'added' AS change_kind, {TRIPLE_COLUMNS}
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT release_name, previous_release, 'removed', {TRIPLE_COLUMNS}
    FROM (FROM earlier EXCEPT FROM later)
    """,
    f"""
    steps AS (
        SELECT release_name, lag(release_name) OVER (ORDER BY release_name) AS previous_release
        FROM mention_triples GROUP BY release_name QUALIFY previous_release IS NOT NULL
    ),
    later AS (SELECT steps.*, {TRIPLE_COLUMNS} FROM steps JOIN mention_triples USING (release_name)),
    earlier AS (
        SELECT steps.*, {TRIPLE_COLUMNS}
        FROM steps JOIN mention_triples ON mention_triples.release_name = previous_release
    )""",
)

KEY_RELEASE_DIFF = build_query(
    f"""
    SELECT compound, CASE WHEN old_keys = [] THEN 'added' WHEN new_keys = [] THEN 'removed'
        ELSE 'rekeyed' END AS change_kind, old_keys, new_keys
    FROM (
        SELECT compound, {_sorted_set("if(age = 2, inchikey, NULL)")} AS old_keys,
            {_sorted_set("if(age = 1, inchikey, NULL)")} AS new_keys
        FROM file_links GROUP BY compound
    ) WHERE old_keys <> new_keys
    """,
    STORE,
)

MIGRATE_LEGACY_PREDICATE = f"""
SELECT s, if(is_older, '{EX}sio/SIO_000011', old.p) AS p, o, o_kind, o_datatype, o_lang,
    count(*) AS n_rows, count(*) FILTER (is_older) AS n_rewritten
FROM (SELECT *, p = '{EX}sio/is-attribute-of' AS is_older FROM key_triples) old GROUP BY ALL
"""

EXTRACT_CLASS_SUBGRAPH = build_query(
    f"""
    SELECT {TRIPLE_COLUMNS} FROM links SEMI JOIN chosen USING (compound)
    UNION FROM chosen_mentions UNION FROM described
    UNION FROM reference_triples WHERE s IN (SELECT o FROM described WHERE o_kind = 'bnode')
    """,
    ENRICHED,
    f"chosen_mentions AS (SELECT {TRIPLE_COLUMNS} FROM mentions SEMI JOIN chosen USING (compound))",
    "described AS (FROM reference_triples SEMI JOIN chosen_mentions USING (s))",
)

VALIDATE_IDENTIFIERS = build_query(
    f"""
    SELECT field_name, bad_value, count(*) AS n_rows FROM (
        SELECT 'mention_publication', s, 'reference/PMID[1-9][0-9]*' FROM mentions
        UNION ALL SELECT 'mention_compound', o, 'compound/CID[1-9][0-9]*' FROM mentions
        UNION ALL SELECT 'link_compound', o, 'compound/CID[1-9][0-9]*' FROM links
        UNION ALL SELECT 'link_key', s, 'inchikey/[A-Z]{{14}}-[A-Z]{{10}}-[A-Z]' FROM links
    ) checks(field_name, bad_value, pattern)
    WHERE NOT (starts_with(bad_value, '{EX}')
        AND regexp_full_match(bad_value[{len(EX) + 1}:], pattern))
    GROUP BY ALL
    """,
    MENTIONS,
    LINKS,
)

LINK_CONFLICTS = build_query(
    """
    SELECT 'many_keys' AS conflict_kind, compound AS subject_id,
        count(DISTINCT inchikey) AS n_partners, count(DISTINCT direct_parent) AS n_classes
    FROM links LEFT JOIN outcomes USING (inchikey) GROUP BY compound HAVING n_partners > 1
    UNION ALL
    SELECT 'many_compounds', inchikey, count(DISTINCT compound) AS n, count(DISTINCT direct_parent)
    FROM links LEFT JOIN outcomes USING (inchikey) GROUP BY inchikey HAVING n > 1
    """,
    ENRICHED,
)

COMPOUND_IDENTITY_CLUSTERS = build_query(
    """
    SELECT DISTINCT compound, cluster_id,
        count(DISTINCT compound) OVER (PARTITION BY cluster_id) AS n_compounds,
        count(DISTINCT inchikey) OVER (PARTITION BY cluster_id) AS n_keys
    FROM (SELECT compound, min(other) AS cluster_id FROM connected GROUP BY compound)
    JOIN links USING (compound)
    """,
    LINKS,
    """
    connected(compound, other) AS (
        SELECT compound, compound FROM links
        UNION SELECT connected.compound, far.compound FROM connected
        JOIN links near ON near.compound = other JOIN links far USING (inchikey)
    )""",
)
