"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EMBEDDING_GROUPS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
        WHERE list_count(embedding) = len(embedding)
            AND list_bool_and([isfinite(x) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
    ), links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
        WHERE list_cosine_similarity(a.v, b.v) >= 0.93
    ), reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
    )
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
        min(other) AS component_id, min(other) = vec_id AS kept
    FROM reached r GROUP BY vec_id
"""

ARCHIVED_RECORDS = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    ), placed AS (
        SELECT *, CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
        CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM placed
"""
