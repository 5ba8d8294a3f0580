SELECT * FROM (
WITH v AS (SELECT DISTINCT version_id, object_key, content FROM bucket_objects
           WHERE lower(regexp_extract(object_key, '[^/](\.[^./]+)$', 1)) = '.txt'),
t AS (SELECT version_id, regexp_replace(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text FROM v),
l AS (SELECT version_id, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines FROM t WHERE text IS NOT NULL)
SELECT version_id, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS line
FROM l, range(1, len(lines) + 1) r(i)
) WHERE length(line) - length(replace(line, '|', '')) <= 1
