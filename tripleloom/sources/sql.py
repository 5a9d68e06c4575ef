"""Expected results of the reader queries, in DuckDB SQL."""

from tripleloom.sql import NTRIPLES, TURTLE, build_query

NTRIPLES_TRIPLES = build_query("FROM ntriples", NTRIPLES)

TURTLE_TRIPLES = build_query("FROM turtle", TURTLE)

# The reason column is omitted because its wording is implementation-specific.
MALFORMED_STATEMENT_LOCATIONS = build_query(
    """
    SELECT 'ntriples' AS syntax, file_path, line_no AS first_line, line_no AS last_line, line_text
    FROM ntriples_statements WHERE subject = ''
    UNION ALL SELECT 'turtle', file_path, first_line, last_line, line_text FROM turtle_broken
    """,
    NTRIPLES,
    TURTLE,
)
