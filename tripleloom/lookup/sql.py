"""DuckDB reference SQL defining the expected results of the lookup queries."""

from tripleloom.sql import ENRICHED, LOOKUPS, build_query

FETCH_WITH_RETRY = build_query(
    """
    SELECT inchikey, try_no,
        'http://classes.example.org/entities/' || inchikey || '.json' AS request_url,
        http_status, kind
    FROM tries SEMI JOIN pairs USING (inchikey)
    """,
    ENRICHED,
)

LOOKUP_OUTCOMES = build_query(
    """
    SELECT inchikey, outcome, tries, if(kind = 'failed', NULL, attempt_id) AS attempt_id,
        if(kind = 'failed', NULL, requested_at) AS decided_at, n_attempts
    FROM outcomes
    """,
    LOOKUPS,
)

PARSE_CLASSIFICATIONS = build_query(
    """
    SELECT attempt_id, inchikey, kind = 'ok' AS well_formed, direct_parent, alternative_parents
    FROM attempts WHERE http_status BETWEEN 200 AND 299
    """,
    LOOKUPS,
)

UPSERT_ANSWER_CACHE = build_query(
    """
    SELECT inchikey, attempt_id, requested_at, kind, direct_parent, alternative_parents
    FROM attempts WHERE kind <> 'failed' QUALIFY try_no = max(try_no) OVER (PARTITION BY inchikey)
    """,
    LOOKUPS,
)

LOOKUP_BACKLOG = build_query(
    """
    SELECT *, row_number() OVER (ORDER BY n_publications DESC, inchikey) AS queue_position FROM (
        SELECT inchikey, coalesce(outcome, 'pending') AS outcome, coalesce(tries, 0) AS tries,
            count(DISTINCT publication) AS n_publications
        FROM links JOIN mention_pairs USING (compound) LEFT JOIN outcomes USING (inchikey)
        GROUP BY ALL
    ) WHERE outcome IN ('pending', 'exhausted')
    """,
    ENRICHED,
)

EXPORT_FAILED_IDS = build_query(
    r"""
    SELECT array_to_string([
        regexp_replace(field, '[\t\n\r]', ' ', 'g')
        FOR field IN [cid, inchikey, outcome, coalesce(error_text, '')]
    ], chr(9)) AS line_text
    FROM pairs JOIN outcomes USING (inchikey) WHERE outcome IN ('not_found', 'exhausted')
    """,
    ENRICHED,
)

CLASSIFICATION_HISTORY = build_query(
    """
    SELECT inchikey, version_no, direct_parent, min(requested_at) AS valid_from,
        lead(min(requested_at)) OVER (PARTITION BY inchikey ORDER BY version_no) AS valid_to,
        count(*) AS n_attempts
    FROM (
        SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY inchikey ORDER BY try_no))::INT
            AS version_no
        FROM (
            SELECT *, [direct_parent] IS DISTINCT FROM
                lag([direct_parent]) OVER (PARTITION BY inchikey ORDER BY try_no) AS is_change
            FROM attempts WHERE kind = 'ok'
        )
    ) GROUP BY inchikey, version_no, direct_parent
    """,
    LOOKUPS,
)

SKELETON_FALLBACK = build_query(
    """
    SELECT inchikey, direct_parent, count(*) AS n_votes,
        (sum(count(*)) OVER (PARTITION BY inchikey))::BIGINT AS n_donors
    FROM (SELECT inchikey FROM links EXCEPT SELECT donor FROM donors)
    JOIN donors ON split_part(inchikey, '-', 1) = split_part(donor, '-', 1)
    GROUP BY inchikey, direct_parent
    QUALIFY row_number() OVER (PARTITION BY inchikey ORDER BY count(*) DESC, direct_parent) = 1
    """,
    ENRICHED,
    "donors AS (SELECT inchikey AS donor, direct_parent FROM outcomes WHERE direct_parent NOTNULL)",
)

SERVICE_CONCURRENCY = build_query(
    """
    SELECT to_timestamp(floor(start / 3600e6) * 3600) AS hour_start, count(*) AS n_requests,
        max(in_flight) AS peak_load, count(*) FILTER (in_flight > 12) AS n_over_limit
    FROM (
        SELECT own.attempt_id, own.start, count(*) AS in_flight
        FROM flights own JOIN flights other ON other.start <= own.start AND own.start < other.stop
        GROUP BY ALL
    ) GROUP BY ALL
    """,
    """
    flights AS (
        SELECT DISTINCT attempt_id, epoch_us(requested_at) AS start,
            start + 1000 * latency_ms::BIGINT AS stop
        FROM lookup_attempts WHERE latency_ms > 0
    )""",
)

# Exact latencies, used to validate the approximate quantiles.
DAILY_LATENCIES = build_query(
    """
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, kind,
        list(latency_ms) AS latencies
    FROM attempts WHERE latency_ms IS NOT NULL GROUP BY ALL
    """,
    LOOKUPS,
)

RETRY_YIELD = build_query(
    """
    SELECT try_no, count(*) AS n_requests, count(*) FILTER (kind = 'ok') AS n_ok,
        count(*) FILTER (kind = 'not_found') AS n_not_found,
        count(*) FILTER (kind = 'failed') AS n_failed,
        (SELECT avg((last.kind <> 'failed' AND last.try_no <= own.try_no)::INT) FROM outcomes last)
            AS decided_share
    FROM tries own GROUP BY try_no
    """,
    LOOKUPS,
)
