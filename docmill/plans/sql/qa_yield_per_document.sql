-- Replies are unfenced, wrapped in brackets and accepted only as strict JSON arrays of objects;
-- white space is Java's \p{IsWhite_Space} plus U+001C..U+001F.
WITH d0 AS (SELECT DISTINCT * FROM model_replies WHERE backend = 'local'),
called AS (SELECT version_id, count(DISTINCT line_no) AS lines_called FROM d0 GROUP BY version_id),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_id, line_no ORDER BY attempt DESC, reply_id DESC) AS rn
    FROM d0 WHERE error IS NULL) WHERE rn = 1),
parsed AS (
  SELECT *,
    CASE WHEN error IS NULL AND json_valid('[' || body || ']')
          AND (body = '' OR (starts_with(body, '{') AND ends_with(body, '}')))
          AND list_bool_and(list_transform(CAST(json_extract('[' || body || ']', '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) IS NOT false
         THEN json_array_length('[' || body || ']') END AS n_objects
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^```json\n', ''), '\n```$', ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM d)),
answered AS (
  SELECT version_id, count(*) AS lines_answered, sum(n_objects) AS pairs FROM parsed WHERE n_objects IS NOT NULL GROUP BY version_id),
keys AS (SELECT DISTINCT version_id, object_key FROM bucket_objects)
SELECT c.version_id, k.object_key, c.lines_called,
  CAST(coalesce(a.lines_answered, 0) AS BIGINT) AS lines_answered,
  CAST(coalesce(a.pairs, 0) AS BIGINT) AS pairs,
  CASE WHEN coalesce(a.lines_answered, 0) > 0 THEN a.pairs / a.lines_answered END AS pairs_per_line
FROM called c LEFT JOIN answered a USING (version_id) LEFT JOIN keys k USING (version_id)
