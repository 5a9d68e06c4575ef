"""DuckDB SQL equivalents of the catalog queries."""

from tripleloom.sql import EX, RELEASES, STORE, build_closure_cte, build_query

LATEST_RELEASE = build_query(
    """
    SELECT * EXCLUDE (age), count(*) OVER (PARTITION BY category, db_name) AS n_releases
    FROM releases QUALIFY age = 1
    """,
    RELEASES,
)

LIST_RELEASE_FILES = build_query(
    """
    SELECT entry_path, category, db_name, release_name, is_dir, size_bytes
    FROM entries JOIN releases ON release_path = array_to_string(segments[:-2], '/')
    WHERE age = 1 AND regexp_full_match(entry_path, '(?s).*[.]ttl([.]gz)?')
    """,
    RELEASES,
)

MANIFEST_FILES = build_query(
    """
    SELECT file_path, release_name, dataset, count(DISTINCT address) AS n_addresses
    FROM listed WHERE is_input GROUP BY ALL
    """,
    STORE,
)

AUDIT_MANIFEST = build_query(
    """
    SELECT file_path, release_name, CASE
        WHEN present.file_path IS NULL THEN 'missing' WHEN wanted.file_path IS NULL THEN 'unlisted'
        WHEN size_bytes = 0 THEN 'empty' ELSE 'ok' END AS finding, size_bytes
    FROM (SELECT DISTINCT file_path, release_name FROM listed) wanted FULL JOIN (
        SELECT entry_path AS file_path, release_name, size_bytes
        FROM entries JOIN manifest_releases ON segments[5] = release_name
        WHERE regexp_full_match(entry_path, '/rdf/chem/(inchikey|reference)/[^/]+/[^/]+')
    ) present USING (file_path, release_name)
    """,
    STORE,
)

WRITE_RUN_PROVENANCE = f"""
SELECT DISTINCT '{EX}run/' || run_id AS s, '{EX}' || name AS p, o,
    if(name = 'rdf/type', 'iri', 'literal') AS o_kind,
    CASE WHEN name LIKE '%AtTime' THEN '{EX}xsd/dateTime' END AS o_datatype
FROM build_runs, LATERAL (VALUES
    ('rdf/type', ['{EX}prov/Activity']),
    ('store/category', [category]),
    ('store/database', [db_name]),
    ('store/release', [release_name]),
    ('dct/description', [run_note]),
    ('prov/startedAtTime', [strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%SZ')]),
    ('prov/endedAtTime', [strftime(make_timestamp(epoch_us(ended_at)), '%Y-%m-%dT%H:%M:%SZ')]),
    ('prov/used', input_paths),
    ('prov/generated', output_paths)
) claims(name, objects), unnest(objects) found(o)
WHERE o IS NOT NULL
"""

PROVENANCE_LINEAGE = build_query(
    """
    SELECT source AS output_path, target AS source_path, distance,
        target NOT IN (SELECT source FROM paths) AS is_origin
    FROM paths
    """,
    """
    steps AS (
        SELECT source, target
        FROM build_runs, unnest(output_paths) outputs(source), unnest(input_paths) inputs(target)
        WHERE ended_at IS NOT NULL
    )""",
    build_closure_cte("paths", "steps"),
)

STALE_OUTPUTS = build_query(
    """
    SELECT DISTINCT run_id, used.release_path AS input_path, run.category, run.db_name,
        run.release_name, newest.release_path AS newest_path
    FROM (
        SELECT * FROM build_runs JOIN releases USING (category, db_name, release_name)
        WHERE age = 1 AND ended_at IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY release_path ORDER BY ended_at DESC, run_id DESC) = 1
    ) run
    JOIN releases used ON list_contains(run.input_paths, used.release_path) AND used.age > 1
    JOIN releases newest
        ON (newest.category, newest.db_name, newest.age) = (used.category, used.db_name, 1)
    """,
    RELEASES,
)

AUDIT_KEY_DUMPS = build_query(
    f"""
    SELECT file_path, release_name,
        (SELECT count(*) FROM held WHERE held.file_path = own.file_path) AS n_links,
        (SELECT count(*) FROM held WHERE held.file_path = own.file_path AND alone) AS n_own_links,
        (SELECT count(DISTINCT (s, o)) FROM turtle WHERE turtle.file_path = own.file_path
            AND p = '{EX}sio/is-attribute-of' AND o_kind = 'iri') AS n_older,
        (SELECT count(*) FROM turtle_broken bad WHERE bad.file_path = own.file_path) AS n_broken
    FROM (
        SELECT DISTINCT file_path, release_name FROM listed WHERE is_input AND dataset = 'inchikey'
    ) own
    """,
    STORE,
    """
    held AS (
        SELECT file_path, count(*) OVER (PARTITION BY age, s, o) = 1 AS alone
        FROM (SELECT DISTINCT file_path, age, s, o FROM file_links)
    )""",
)
