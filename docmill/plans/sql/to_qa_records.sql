-- Replies are unfenced, wrapped in brackets and accepted only as strict JSON arrays of objects;
-- white space is Java's \p{IsWhite_Space} plus U+001C..U+001F.
WITH d AS (SELECT DISTINCT reply_id, version_id, line_no, backend, context, reply, error FROM model_replies WHERE error IS NULL),
parsed AS (
  SELECT *,
    CASE WHEN error IS NULL AND json_valid('[' || body || ']')
          AND (body = '' OR (starts_with(body, '{') AND ends_with(body, '}')))
          AND list_bool_and(list_transform(CAST(json_extract('[' || body || ']', '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) IS NOT false
         THEN json_array_length('[' || body || ']') END AS n_objects
  FROM (SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(reply, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^```json\n', ''), '\n```$', ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS body FROM d)),
objs AS (
  SELECT p.reply_id, p.version_id, p.line_no, p.backend, p.context, t.o, CAST(t.i - 1 AS INTEGER) AS pair_no
  FROM parsed p, unnest(CAST(json_extract('[' || p.body || ']', '$[*]') AS JSON[])) WITH ORDINALITY AS t(o, i)
  WHERE p.n_objects > 0),
kv AS (
  SELECT reply_id, pair_no, e.key, e.id,
    CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL
         ELSE CAST(e.value AS VARCHAR) END AS value
  FROM objs, json_each(objs.o) e),
last_values AS (
  SELECT reply_id, pair_no, key, min(id) AS first_id, first(value ORDER BY id DESC) AS value FROM kv GROUP BY ALL),
entries AS (
  SELECT o.*, coalesce((
    SELECT list(struct_pack(key := l.key, value := l.value) ORDER BY l.first_id)
    FROM last_values l WHERE l.reply_id = o.reply_id AND l.pair_no = o.pair_no), []) AS entries
  FROM objs o)
SELECT reply_id, pair_no,
  CASE WHEN len(list_filter(entries, lambda e: contains(lower(e.key), 'q'))) > 0
       THEN list_filter(entries, lambda e: contains(lower(e.key), 'q'))[-1].value ELSE '' END AS question,
  '' AS input,
  CASE WHEN len(list_filter(entries, lambda e: NOT contains(lower(e.key), 'q') AND contains(lower(e.key), 'a'))) > 0
       THEN list_filter(entries, lambda e: NOT contains(lower(e.key), 'q') AND contains(lower(e.key), 'a'))[-1].value ELSE '' END AS answer
FROM entries
