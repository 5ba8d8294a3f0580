-- A line is one record when, without one leading BOM and edge white space (Java's
-- \p{IsWhite_Space} plus U+001C..U+001F), it is one strict JSON object.
WITH t AS (
  SELECT file_name, line_no,
    regexp_replace(regexp_replace(raw, '^\x{FEFF}', ''), '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
  FROM qa_jsonl_lines),
obj AS (SELECT *, json_valid(text) AND json_type(text) = 'OBJECT' AS is_obj FROM t WHERE text <> ''),
kv AS (
  SELECT file_name, line_no, e.key, e.id,
    CASE WHEN e.type = 'VARCHAR' THEN json_extract_string(e.value, '$') WHEN e.type = 'NULL' THEN NULL
         ELSE CAST(e.value AS VARCHAR) END AS value
  FROM obj, json_each(obj.text) e WHERE is_obj),
last_values AS (SELECT file_name, line_no, key, first(value ORDER BY id DESC) AS value FROM kv GROUP BY ALL),
wide AS (
  SELECT file_name, line_no,
    bool_or(key = 'question') AS has_question, bool_or(key = 'instruction') AS has_instruction,
    max(value) FILTER (WHERE key = 'question') AS question_v,
    max(value) FILTER (WHERE key = 'instruction') AS instruction_v,
    max(value) FILTER (WHERE key = 'answer') AS answer_v,
    max(value) FILTER (WHERE key = 'output') AS output_v,
    max(value) FILTER (WHERE key = 'input') AS input_v,
    max(value) FILTER (WHERE key = 'source') AS source_v
  FROM last_values GROUP BY ALL),
typed AS (
  SELECT o.file_name, o.line_no,
    CASE WHEN w.has_question THEN 'qa' WHEN w.has_instruction THEN 'instruction' END AS layout, w.*
  FROM obj o LEFT JOIN wide w USING (file_name, line_no))
SELECT file_name, line_no,
  CASE WHEN layout IS NULL THEN 'quarantined' ELSE 'ok' END AS status,
  layout,
  CASE WHEN layout = 'qa' THEN question_v WHEN layout = 'instruction' THEN instruction_v END AS question,
  CASE WHEN layout IS NOT NULL THEN input_v END AS input,
  CASE WHEN layout = 'qa' THEN answer_v WHEN layout = 'instruction' THEN output_v END AS answer,
  CASE WHEN layout IS NOT NULL THEN source_v END AS source
FROM typed
