"""DuckDB reference queries that the tests use to verify the output of two jobs."""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT query.vec_id AS query_id, other.vec_id,
               list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)])
                   ::BIGINT AS score
        FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
        WHERE query.vec_id % 100 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 10
"""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY html) AS first_id
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads
"""
