WITH v AS (SELECT DISTINCT version_id, object_id, object_key, modified_at, content FROM bucket_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, version_id DESC) AS rn FROM v)
  WHERE rn = 1 AND lower(regexp_extract(object_key, '[^/](\.[^./]+)$', 1)) = '.txt'),
t AS (SELECT version_id, regexp_replace(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text FROM cur),
l AS (SELECT version_id, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines FROM t WHERE text IS NOT NULL),
x AS (SELECT version_id, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS line FROM l, range(1, len(lines) + 1) r(i)),
-- Unicode white space as Java's \p{IsWhite_Space}, plus the separators U+001C..U+001F.
k AS (
  SELECT version_id, line_no,
    regexp_replace(line, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS context
  FROM x WHERE length(line) - length(replace(line, '|', '')) <= 1)
SELECT version_id, line_no, context FROM k
WHERE NOT EXISTS (
  SELECT 1 FROM model_replies m
  WHERE m.backend = 'local' AND m.error IS NULL AND m.version_id = k.version_id AND m.line_no = k.line_no)
