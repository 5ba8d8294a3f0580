-- Replies are unfenced, wrapped in brackets and accepted only as strict JSON arrays of objects;
-- white space is Java's \p{IsWhite_Space} plus U+001C..U+001F.
WITH d AS (SELECT DISTINCT reply_id, version_id, line_no, backend, context, reply, error FROM model_replies),
parsed AS (
  SELECT *,
    CASE WHEN error IS NULL AND json_valid('[' || body || ']')
          AND (body = '' OR (starts_with(body, '{') AND ends_with(body, '}')))
          AND list_bool_and(list_transform(CAST(json_extract('[' || body || ']', '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) IS NOT false
         THEN json_array_length('[' || body || ']') END AS n_objects
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^```json\n', ''), '\n```$', ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM d))
SELECT reply_id, version_id, line_no, backend, context,
  CASE WHEN error IS NOT NULL THEN 'call' ELSE 'parse' END AS stage,
  CASE WHEN error IS NOT NULL THEN error ELSE 'reply is not a strict JSON list of objects' END AS message
FROM parsed WHERE error IS NOT NULL OR n_objects IS NULL
