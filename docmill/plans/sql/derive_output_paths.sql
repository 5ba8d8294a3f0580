WITH v AS (SELECT DISTINCT version_id, object_key FROM bucket_objects),
p AS (
  SELECT version_id, object_key,
    CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) ELSE '' END AS area,
    regexp_extract(object_key, '([^/]*)$', 1) AS file_name
  FROM v)
SELECT version_id, object_key, area, file_name,
  CASE WHEN area = '' THEN file_name || '.txt' ELSE area || '/' || file_name || '.txt' END AS out_path
FROM p
