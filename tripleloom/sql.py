"""Shared SQL fragments for the DuckDB reference queries used in tests.

Each package's ``sql`` module defines the expected results of its queries in straightforward SQL
that is not optimized for scale. Input tables must be registered as views under their own names.
"""

from __future__ import annotations

EX = "http://example.org/"
TRIPLE_COLUMNS = "s, p, o, o_kind, o_datatype, o_lang"
CLASS_IRI = f"replace(class_id, 'CHEMONTID:', '{EX}obo/CHEMONTID_')"

IRI_TEXT = r'[^\x00-\x20<>"{}|^`\\]+'
BLANK_NODE = "_:[A-Za-z0-9_]+"
LANGUAGE_TAG = "[A-Za-z]+(?:-[A-Za-z0-9]+)*"

_WS = r"[ \t\r]*"
_HEX = "[0-9A-Fa-f]"
_UNICODE_SCALAR = f"(?:[0-9A-CEFa-cef]{_HEX}{{3}}|[Dd][0-7]{_HEX}{{2}})"
_ESCAPE = rf"""\\(?:[tbnrf"''\\]|(?:u|U0000){_UNICODE_SCALAR}|U00(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"""
_STRING = rf'"(?:[^"\\]|{_ESCAPE})*"'
_IRI = f"<{IRI_TEXT}>"
_NAME = rf"(?:{_IRI}|(?:[A-Za-z][\w-]*)?:[\w-]*)"
_NTRIPLES_LINE = (
    rf"(?s)^{_WS}({_IRI}|{BLANK_NODE}){_WS}({_IRI}){_WS}"
    rf"({_IRI}|{BLANK_NODE}|{_STRING}(?:\^\^{_IRI}|@{LANGUAGE_TAG})?){_WS}\.{_WS}(?:#.*)?$"
)
_TURTLE_TOKEN = (
    rf"{_NAME}|{BLANK_NODE}|{_STRING}(?:\^\^{_NAME}|@{LANGUAGE_TAG})?|@?[\w-]+|[^ \t\r]"
)
_IS_CONTENT_LINE = f"NOT regexp_matches(line_text, '^{_WS}(#|$)')"


def build_query(select_sql: str, *ctes: str) -> str:
    """Prepend the given common table expressions (CTEs) to ``select_sql``."""
    return f"WITH RECURSIVE {','.join(ctes)}\n{select_sql}"


def _select_triple_columns(tokens_table: str) -> str:
    """Build SQL that parses N-Triples ``subject``, ``verb`` and ``object`` into triple columns."""
    return rf"""
    SELECT file_path, trim(subject, '<>') AS s, trim(verb, '<>') AS p,
        CASE WHEN object[1] <> '"' THEN trim(object, '<>') ELSE coalesce(array_to_string([
            CASE WHEN piece[1] <> '\' THEN piece
                 WHEN piece[2] IN ('u', 'U') THEN chr(('0x' || piece[3:])::INT)
                 ELSE translate(piece[2], 'tbnrf',
                     concat(chr(9), chr(8), chr(10), chr(13), chr(12)))
            END
            FOR piece IN regexp_extract_all(
                regexp_extract(object, '(?s)"(.*)"', 1), '\\u.{{4}}|\\U.{{8}}|\\.|[^\\]+')
        ], ''), '') END AS o,
        CASE object[1] WHEN '<' THEN 'iri' WHEN '_' THEN 'bnode' ELSE 'literal' END AS o_kind,
        nullif(regexp_extract(object, '"\^\^<([^"]*)>$', 1), '') AS o_datatype,
        nullif(regexp_extract(object, '"@([^"]*)$', 1), '') AS o_lang
    FROM {tokens_table}"""


def select_links(triples_table: str) -> str:
    """Build SQL that selects the InChIKey-to-compound links from ``triples_table``."""
    return f"""
    SELECT *, o AS compound, replace(o, '{EX}compound/', '') AS cid,
        replace(s, '{EX}inchikey/', '') AS inchikey
    FROM {triples_table} WHERE p = '{EX}sio/SIO_000011' AND o_kind = 'iri'"""


def select_parents(responses_table: str) -> str:
    """Build SQL that selects ``inchikey``, ``graph_name`` and ``class_id`` for each parent class."""
    return f"""
    SELECT inchikey, 'direct_parent' AS graph_name, direct_parent AS class_id
    FROM {responses_table} WHERE direct_parent IS NOT NULL
    UNION ALL SELECT inchikey, 'alternative_parents', unnest(alternative_parents) FROM {responses_table}"""


def build_closure_cte(cte_name: str, edges_table: str) -> str:
    """Build a transitive closure CTE with the shortest ``distance`` from ``source`` to ``target``."""
    return f"""
{cte_name}(source, target, distance) USING KEY (source, target) AS (
    SELECT DISTINCT source, target, 1 FROM {edges_table} WHERE source <> target
    UNION ALL
    SELECT DISTINCT path.source, step.target, path.distance + 1
    FROM {cte_name} path JOIN {edges_table} step ON step.source = path.target
    WHERE path.source <> step.target AND NOT EXISTS (
        FROM recurring.{cte_name} known WHERE known.source = path.source AND known.target = step.target)
)"""


NTRIPLES = f"""
ntriples_statements AS (
    SELECT *, unnest(regexp_extract(line_text, '{_NTRIPLES_LINE}', ['subject', 'verb', 'object']))
    FROM mention_lines WHERE {_IS_CONTENT_LINE}
),
ntriples AS ({_select_triple_columns("ntriples_statements WHERE subject <> ''")})"""

TURTLE = rf"""
turtle_numbered AS (
    SELECT *, count(*) FILTER (regexp_matches(line_text, '\.{_WS}$')) OVER (
        PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS statement_no
    FROM turtle_lines WHERE {_IS_CONTENT_LINE}
),
turtle_tokens AS (
    SELECT file_path, min(line_no) AS first_line, max(line_no) AS last_line,
        arg_min(line_text, line_no) AS line_text,
        flatten(list(regexp_extract_all(line_text, '{_TURTLE_TOKEN}') ORDER BY line_no)) AS tokens
    FROM turtle_numbered GROUP BY file_path, statement_no
),
turtle_statements AS MATERIALIZED (
    SELECT *, array_to_string([
        CASE WHEN token IN (',', ';', '.', 'a', '@prefix') THEN token[1]
             WHEN regexp_full_match(token, '{_NAME}') THEN 'i'
             WHEN regexp_full_match(token, '{BLANK_NODE}') THEN 'b'
             WHEN token LIKE '"_%' THEN 'l' ELSE '?' END
        FOR token IN tokens], '') AS shape,
        shape = '@ii.' AND tokens[2] LIKE '%:' AND tokens[3] LIKE '<%' AS declares,
        regexp_full_match(shape, '[ib][ia][ibl](,[ibl])*(;[ia][ibl](,[ibl])*)*;?\.') AS fits
    FROM turtle_tokens
),
turtle_names AS (
    SELECT *, regexp_extract(token, '(?s)^(".*"\^\^)?((?:[A-Za-z][\w-]*)?:)([\w-]*)$',
        ['literal', 'prefix', 'local']) AS name
    FROM (SELECT file_path, first_line, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n
          FROM turtle_statements WHERE fits)
),
turtle_terms AS MATERIALIZED (
    SELECT used.file_path, used.first_line, n,
        CASE WHEN token = 'a' THEN '<{EX}rdf/type>' WHEN name.prefix = '' THEN token
             ELSE name.literal || bound.iri[:-2] || name.local || '>' END AS term
    FROM turtle_names used ASOF LEFT JOIN (
        SELECT file_path, first_line, tokens[2] AS prefix, tokens[3] AS iri
        FROM turtle_statements WHERE declares
    ) bound ON bound.file_path = used.file_path AND bound.prefix = used.name.prefix
        AND bound.first_line < used.first_line
),
turtle_broken AS (
    SELECT * FROM turtle_statements WHERE NOT (fits OR declares) OR (file_path, first_line) IN (
        SELECT (file_path, first_line) FROM turtle_terms WHERE term IS NULL)
),
turtle_roles AS (
    SELECT *, n = 2 OR lag(term, 1, '') OVER (PARTITION BY file_path, first_line ORDER BY n) = ';'
        AS is_verb
    FROM turtle_terms ANTI JOIN turtle_broken USING (file_path, first_line)
),
turtle_claims AS (
    SELECT file_path, first(term) OVER so_far AS subject, term AS object,
        last(CASE WHEN is_verb THEN term END IGNORE NULLS) OVER so_far AS verb
    FROM turtle_roles WINDOW so_far AS (PARTITION BY file_path, first_line ORDER BY n)
    QUALIFY n > 1 AND NOT is_verb AND term NOT IN (',', ';', '.')
),
turtle AS MATERIALIZED ({_select_triple_columns("turtle_claims")})"""

RELEASES = """
entries AS (SELECT DISTINCT *, string_split(entry_path, '/') AS segments FROM store_entries),
releases AS (
    SELECT segments[3] AS category, segments[4] AS db_name, segments[5] AS release_name,
        entry_path AS release_path, modified_at, row_number() OVER (
            PARTITION BY category, db_name ORDER BY modified_at DESC, release_name DESC) AS age
    FROM entries WHERE is_dir AND regexp_full_match(entry_path, '/rdf(/[^/]+){3}')
),
mention_releases AS (SELECT * FROM releases WHERE category = 'lit' AND db_name = 'PMID_CID'),
manifest_releases AS (SELECT * FROM releases WHERE category = 'chem' AND db_name = 'void')"""

# CTEs for the store's files, each with the ``age`` rank of its release (1 is the latest).
STORE = f"""{RELEASES},{NTRIPLES},{TURTLE},
listed AS (
    SELECT release_name, age, replace(s, '{EX}dataset/', '') AS dataset, o AS address,
        concat_ws('/', '/rdf/chem', dataset, release_name,
            replace(regexp_extract(o, '([^/]+)/*$', 1), '.gz', '')) AS file_path,
        contains(o, if(dataset = 'inchikey', 'pc_inchikey2compound', '_type')) AS is_input
    FROM turtle JOIN manifest_releases ON turtle.file_path = release_path || '/void.ttl'
    WHERE s IN ('{EX}dataset/inchikey', '{EX}dataset/reference') AND p = '{EX}void/dataDump'
        AND trim(o, '/') <> ''
),
dumps AS (
    SELECT * FROM turtle
    JOIN (SELECT DISTINCT file_path, dataset, age FROM listed WHERE is_input) USING (file_path)
),
file_links AS ({select_links("(FROM dumps WHERE dataset = 'inchikey')")}),
file_mentions AS (
    SELECT release_name, age, s AS publication, o AS compound
    FROM ntriples JOIN mention_releases ON starts_with(file_path, release_path || '/pmid_cid.ttl/')
    WHERE o_kind = 'iri'
)"""

LOOKUPS = f"""
judged AS (
    SELECT DISTINCT *, CASE
        WHEN http_status BETWEEN 200 AND 299 AND json_valid(body) THEN 'ok'
        WHEN http_status = 404 OR contains(error_text, ':404')
            OR contains(error_text, 'public/404.html') THEN 'not_found'
        ELSE 'failed' END AS kind,
        CASE WHEN kind = 'ok' THEN body END AS answer
    FROM lookup_attempts
),
attempts AS MATERIALIZED (
    SELECT * EXCLUDE (body, answer),
        CASE WHEN json_type(answer, '$.direct_parent.chemont_id') = 'VARCHAR'
            THEN answer ->> '$.direct_parent.chemont_id' END AS direct_parent,
        CASE WHEN json_type(answer, '$.superclass.chemont_id') = 'VARCHAR'
            THEN answer ->> '$.superclass.chemont_id' END AS superclass,
        CASE WHEN json_type(answer, '$.alternative_parents') = 'ARRAY'
            AND json_array_length(answer, '$.alternative_parents') = len([
                1 FOR type IN json_type(answer, '$.alternative_parents[*].chemont_id')
                IF type = 'VARCHAR'])
            THEN answer ->> '$.alternative_parents[*].chemont_id' END AS alternative_parents,
        row_number() OVER (PARTITION BY inchikey ORDER BY requested_at, attempt_id)::INT AS try_no,
        count(*) OVER (PARTITION BY inchikey) AS n_attempts
    FROM judged
),
tries AS (
    SELECT * FROM attempts WHERE try_no <= 11 QUALIFY try_no <= coalesce(
        min(try_no) FILTER (kind <> 'failed') OVER (PARTITION BY inchikey), 11)
),
outcomes AS (
    SELECT *, try_no AS tries, CASE
        WHEN kind <> 'failed' THEN kind WHEN try_no = 11 THEN 'exhausted' ELSE 'pending'
        END AS outcome
    FROM tries QUALIFY try_no = max(try_no) OVER (PARTITION BY inchikey)
),
parents AS ({select_parents("outcomes")})"""

MENTIONS = """
mentions AS (SELECT *, s AS publication, o AS compound FROM mention_triples WHERE o_kind = 'iri'),
mention_pairs AS (SELECT DISTINCT publication, compound FROM mentions)"""

LINKS = f"links AS ({select_links('key_triples')})"

# CTEs for mentions, links, lookups and the relations derived from them.
ENRICHED = f"""{MENTIONS},{LINKS},{LOOKUPS},
pairs AS (SELECT DISTINCT cid, inchikey FROM links SEMI JOIN mentions USING (compound)),
memberships AS (
    SELECT compound, class_id, bool_or(graph_name = 'direct_parent') AS is_direct
    FROM links JOIN parents USING (inchikey) GROUP BY ALL
),
chosen AS (
    SELECT DISTINCT compound FROM links JOIN outcomes USING (inchikey)
    WHERE superclass = 'CHEMONTID:7000003'
)"""

DESCRIPTIONS = f"""
descriptions AS (
    SELECT *, s AS publication,
        CASE WHEN p = '{EX}rdf/type' AND o_kind = 'iri' THEN o END AS type,
        CASE WHEN p = '{EX}fabio/hasSubjectTerm' AND o_kind = 'iri' THEN o END AS topic,
        CASE WHEN p = '{EX}cito/cites' AND o_kind = 'iri' THEN o END AS cited,
        CASE WHEN p = '{EX}dct/title' AND o_kind = 'literal' THEN o END AS title,
        CASE WHEN p = '{EX}dct/date' AND o_kind = 'literal' AND o NOT LIKE '0000%'
            AND regexp_full_match(o, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(o AS DATE) END AS valid_date
    FROM reference_triples
)"""

GRAPH = f"""
graph AS (
    SELECT 'mention_triples' AS graph_name, {TRIPLE_COLUMNS} FROM mention_triples
    UNION ALL SELECT 'key_triples', {TRIPLE_COLUMNS} FROM key_triples
    UNION ALL SELECT 'reference_triples', {TRIPLE_COLUMNS} FROM reference_triples
)"""
