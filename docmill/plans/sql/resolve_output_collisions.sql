WITH v AS (SELECT DISTINCT version_id, object_id, object_key, modified_at FROM bucket_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, version_id DESC) AS rn FROM v)
  WHERE rn = 1),
p AS (
  SELECT object_id, object_key,
    CASE WHEN contains(object_key, '/')
      THEN split_part(object_key, '/', 1) || '/' || regexp_extract(object_key, '([^/]*)$', 1) || '.txt'
      ELSE object_key || '.txt' END AS out_path
  FROM cur)
SELECT object_id, object_key, out_path,
  count(*) OVER (PARTITION BY out_path) AS n_sources,
  object_key = max(object_key) OVER (PARTITION BY out_path) AS is_winner
FROM p
