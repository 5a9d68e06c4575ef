"""DuckDB SQL queries that reproduce the results of the incremental jobs."""

from tripleloom.sql import (
    CLASS_IRI,
    EX,
    LOOKUPS,
    NTRIPLES,
    TRIPLE_COLUMNS,
    STORE,
    TURTLE,
    build_query,
)

UPDATE_TO_NEXT_RELEASE = build_query(
    f"""
    SELECT graph_name, '{EX}compound/' || cid AS s, {CLASS_IRI} AS o, CASE
        WHEN max(age) = 1 THEN 'added' WHEN min(age) = 2 THEN 'removed' ELSE 'kept'
        END AS change_kind
    FROM (SELECT age, cid, inchikey FROM file_links SEMI JOIN file_mentions USING (age, compound))
    JOIN parents USING (inchikey) WHERE age <= 2 GROUP BY ALL
    """,
    STORE,
    LOOKUPS,
)

LOAD_TRIPLE_STORE = build_query(
    f"""
    SELECT syntax, file_path, count(s) AS n_triples,
        count(DISTINCT ({TRIPLE_COLUMNS})) FILTER (s IS NOT NULL) AS n_distinct,
        count(DISTINCT p) AS n_predicates, count(line_text) AS n_broken
    FROM (
        SELECT 'ntriples' AS syntax, * FROM (
            FROM ntriples UNION ALL BY NAME SELECT file_path FROM mention_lines
            UNION ALL BY NAME
            SELECT file_path, line_text FROM ntriples_statements WHERE subject = ''
        )
        UNION ALL BY NAME SELECT 'turtle' AS syntax, * FROM (
            FROM turtle UNION ALL BY NAME SELECT file_path FROM turtle_lines
            UNION ALL BY NAME SELECT file_path, line_text FROM turtle_broken
        )
    ) GROUP BY ALL
    """,
    NTRIPLES,
    TURTLE,
)
