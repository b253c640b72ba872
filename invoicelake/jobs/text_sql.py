"""Independent SQL (DuckDB dialect) for the document hashing jobs."""

from __future__ import annotations

CONTENT_HASH_SQL = "SELECT doc_id, sha256(text) AS content_hash FROM documents"

STABLE_BUCKET_SQL = """SELECT doc_id,
  cast(('0x' || left(sha256(source), 12))::BIGINT % 1000 AS BIGINT) AS bucket,
  'demo_hash_' || left(sha256(text), 16) AS token
FROM documents"""

SKIP_PROCESSED_SQL = """WITH cut AS (SELECT (min(doc_id) + max(doc_id)) // 2 + 1 AS c FROM documents),
h AS (SELECT doc_id, sha256(text) AS content_hash FROM documents)
SELECT min(doc_id) AS doc_id, content_hash FROM h, cut
WHERE doc_id >= cut.c
  AND NOT EXISTS (SELECT 1 FROM h AS p WHERE p.doc_id < cut.c AND p.content_hash IS NOT DISTINCT FROM h.content_hash)
GROUP BY content_hash"""
