WITH v AS (SELECT DISTINCT version_id, object_id, object_key, etag, size_bytes, modified_at FROM bucket_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, version_id DESC) AS rn FROM v)
  WHERE rn = 1),
agg AS (SELECT object_id, count(DISTINCT version_id) AS n_versions, min(listed_at) AS first_seen FROM bucket_objects GROUP BY object_id)
SELECT cur.object_id, object_key, version_id, etag, size_bytes, modified_at, n_versions, first_seen
FROM cur JOIN agg USING (object_id)
