WITH v AS (SELECT DISTINCT version_id, object_key, content FROM bucket_objects
           WHERE lower(regexp_extract(object_key, '[^/](\.[^./]+)$', 1)) = '.txt'),
d AS (SELECT version_id, try(decode(content)) AS raw FROM v)
SELECT version_id,
  CASE WHEN raw IS NULL THEN 'error' ELSE 'ok' END AS status,
  regexp_replace(regexp_replace(raw, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
FROM d
