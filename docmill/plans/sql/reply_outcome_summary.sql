-- Replies are unfenced, wrapped in brackets and accepted only as strict JSON arrays of objects;
-- white space is Java's \p{IsWhite_Space} plus U+001C..U+001F.
WITH d AS (SELECT DISTINCT reply_id, backend, model, version_id, line_no, reply, error FROM model_replies),
parsed AS (
  SELECT *,
    CASE WHEN error IS NULL AND json_valid('[' || body || ']')
          AND (body = '' OR (starts_with(body, '{') AND ends_with(body, '}')))
          AND list_bool_and(list_transform(CAST(json_extract('[' || body || ']', '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) IS NOT false
         THEN json_array_length('[' || body || ']') END AS n_objects
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^```json\n', ''), '\n```$', ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM d))
SELECT backend, model,
  count(*) AS calls,
  count(error) AS failed_calls,
  count(*) FILTER (WHERE error IS NULL AND n_objects IS NULL) AS unparseable,
  count(*) FILTER (WHERE n_objects = 0) AS empty,
  CAST(coalesce(sum(n_objects), 0) AS BIGINT) AS pairs,
  count(DISTINCT (version_id, line_no)) AS lines,
  count(DISTINCT (version_id, line_no)) FILTER (WHERE n_objects > 0) AS lines_with_pairs,
  count(error) / count(*) AS fail_rate
FROM parsed GROUP BY backend, model
