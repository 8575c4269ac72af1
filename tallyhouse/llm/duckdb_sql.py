"""DuckDB reference queries that compute expected results independently for the tests."""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    stored AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id FROM payloads),
    planned AS (SELECT *, strlen(payload) >= 1000 AND page_id < last_id AS revisits FROM stored)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
        CASE WHEN revisits THEN last_id END AS refers_to
    FROM planned
"""
