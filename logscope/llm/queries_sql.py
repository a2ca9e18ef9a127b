"""DuckDB reference queries for the corpus results expressible in SQL, written for clarity rather than performance."""

NEAREST_EMBEDDINGS = """
WITH signs AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false) FOR x IN embedding] AS bits
    FROM embeddings WHERE len(embedding) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbor_id,
           len([b FOR b IN list_zip(q.bits, r.bits) IF coalesce(b[1], false) != coalesce(b[2], false)])::INT AS distance
    FROM signs q, signs r WHERE q.vec_id % 50 = 0
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank
FROM pairs QUALIFY rank <= 10"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND first_id < page_id, first_id, NULL) AS refers_to,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)"""
