WITH v AS (SELECT DISTINCT version_id, object_id, object_key, modified_at, content, fetch_error FROM bucket_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, version_id DESC) AS rn FROM v)
  WHERE rn = 1),
f AS (SELECT *, lower(nullif(regexp_extract(object_key, '[^/](\.[^./]+)$', 1), '')) AS sfx FROM cur),
g AS (
  SELECT *, CASE sfx
    WHEN '.pdf' THEN 'pdf' WHEN '.hwp' THEN 'hwp' WHEN '.docx' THEN 'docx' WHEN '.doc' THEN 'docx'
    WHEN '.txt' THEN 'txt' WHEN '.xlsx' THEN 'xlsx' WHEN '.xls' THEN 'xlsx' WHEN '.csv' THEN 'csv'
    WHEN '.pptx' THEN 'pptx' WHEN '.ppt' THEN 'pptx' ELSE 'invalid' END AS format FROM f),
errs AS (
  SELECT version_id, format, min(error) AS error FROM (
    SELECT version_id, 'pdf' AS format, error FROM pdf_elements WHERE error IS NOT NULL
    UNION ALL SELECT version_id, 'docx', error FROM docx_blocks WHERE error IS NOT NULL
    UNION ALL SELECT version_id, 'pptx', error FROM slide_runs WHERE error IS NOT NULL
    UNION ALL SELECT version_id, 'hwp', error FROM hwp_records WHERE error IS NOT NULL
    UNION ALL SELECT version_id, 'xlsx', error FROM sheet_cells WHERE error IS NOT NULL) GROUP BY ALL),
s AS (
  SELECT g.*, errs.error AS decode_error,
    CASE WHEN content IS NULL THEN 'error'
         WHEN g.format = 'invalid' OR sfx IN ('.doc', '.ppt', '.xls') THEN 'unsupported'
         WHEN g.format IN ('txt', 'csv') AND try(decode(content)) IS NULL THEN 'error'
         WHEN errs.error IS NOT NULL THEN 'error'
         ELSE 'ok' END AS status
  FROM g LEFT JOIN errs ON errs.version_id = g.version_id AND errs.format = g.format)
SELECT object_id, status,
  CASE WHEN status = 'ok' THEN 'corpus' ELSE 'rejects' END AS destination,
  CASE WHEN status = 'ok' THEN NULL WHEN content IS NULL THEN 'fetch'
       WHEN status = 'unsupported' THEN 'unsupported' ELSE 'decode' END AS reason,
  CASE WHEN status = 'ok' THEN NULL
       ELSE coalesce(CASE WHEN content IS NULL THEN fetch_error
         WHEN sfx IN ('.doc', '.ppt', '.xls') THEN 'legacy binary format not supported: ' || object_key
         WHEN format = 'invalid' THEN 'no extraction route for key: ' || object_key
         WHEN format IN ('txt', 'csv') AND try(decode(content)) IS NULL THEN 'content is not valid UTF-8'
         ELSE decode_error END, 'unknown') END AS message
FROM s
