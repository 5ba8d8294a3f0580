WITH b AS (SELECT DISTINCT object_key FROM bucket_objects),
m AS (SELECT object_key, count(*) AS n_entries, count(DISTINCT citation) AS n_citations FROM source_manifest GROUP BY object_key)
SELECT coalesce(b.object_key, m.object_key) AS object_key,
  b.object_key IS NOT NULL AS in_bucket,
  m.object_key IS NOT NULL AS in_manifest,
  coalesce(m.n_entries, 0)::BIGINT AS n_entries,
  coalesce(m.n_citations, 0)::BIGINT AS n_citations
FROM b FULL OUTER JOIN m ON b.object_key = m.object_key
