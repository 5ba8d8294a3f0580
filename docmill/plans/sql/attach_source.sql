WITH v AS (SELECT DISTINCT version_id, object_key FROM bucket_objects),
m AS (
  SELECT object_key, citation FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY registered_at, citation NULLS LAST) AS rn
    FROM source_manifest) WHERE rn = 1)
SELECT v.version_id, v.object_key, m.citation AS source FROM v LEFT JOIN m USING (object_key)
