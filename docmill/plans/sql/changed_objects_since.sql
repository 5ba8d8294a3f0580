WITH v AS (SELECT DISTINCT version_id, object_id, object_key, etag, listed_at FROM bucket_objects),
before AS (SELECT * FROM v WHERE listed_at <= TIMESTAMP '2025-01-01 00:00:00'),
after AS (SELECT * FROM v WHERE listed_at > TIMESTAMP '2025-01-01 00:00:00')
SELECT a.version_id, a.object_id, a.object_key,
  CASE WHEN EXISTS (SELECT 1 FROM before b WHERE b.object_id = a.object_id) THEN 'updated' ELSE 'new' END AS change
FROM after a
WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.object_id = a.object_id AND b.etag = a.etag)
