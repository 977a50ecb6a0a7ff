"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + 10 * (place // 8), 10))::BIGINT >> (35 - 5 * (place % 8))) & 31)
        ] FOR place IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type, nullif(first_page, page_id) AS refers_to
FROM payloads
"""
