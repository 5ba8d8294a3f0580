-- Prompts of the local flow; the wording is docmill's own template (docmill.operators.prompts).
WITH lines AS (
SELECT * FROM (
WITH v AS (SELECT DISTINCT version_id, object_key, content FROM bucket_objects
           WHERE lower(regexp_extract(object_key, '[^/](\.[^./]+)$', 1)) = '.txt'),
t AS (SELECT version_id, regexp_replace(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text FROM v),
l AS (SELECT version_id, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS lines FROM t WHERE text IS NOT NULL)
SELECT version_id, CAST(i - 1 AS INTEGER) AS line_no, lines[i] AS line
FROM l, range(1, len(lines) + 1) r(i)
) WHERE length(line) - length(replace(line, '|', '')) <= 1
),
ctx AS (SELECT version_id, line_no, regexp_replace(line, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS context FROM lines)
SELECT version_id, line_no, context, 'report for policy study' AS domain, CAST(3 AS INTEGER) AS num_questions,
  'You are a teacher preparing study material from a ' || 'report for policy study' || '. Read the context below and write exactly ' || '3' || ' different questions about it, in Korean. Vary the kind of question, use only facts stated in the context, and answer each question with a complete sentence.' || chr(10) || '' || chr(10) || 'Context:' || chr(10) || '' || context || '' || chr(10) || '' || chr(10) || 'Reply with bare JSON objects separated by commas, one per question, each of the form {"question": "...", "answer": "..."}, and nothing else.' || chr(10) || 'Examples of the form:' || chr(10) || '{"question": "What does the plan aim to reduce?", "answer": "The plan aims to reduce waiting times."},' || chr(10) || '{"question": "When does the rule take effect?", "answer": "The rule takes effect next year."},' || chr(10) || '{"question": "Who reviews the budget?", "answer": "The finance committee reviews the budget."}' AS prompt
FROM ctx
