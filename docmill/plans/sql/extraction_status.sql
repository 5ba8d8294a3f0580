WITH v AS (SELECT DISTINCT version_id, object_id, object_key, modified_at, content FROM bucket_objects),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY modified_at DESC, version_id DESC) AS rn FROM v)
  WHERE rn = 1),
f AS (
  SELECT *, lower(nullif(regexp_extract(object_key, '[^/](\.[^./]+)$', 1), '')) AS sfx FROM cur),
g AS (
  SELECT *, CASE sfx
    WHEN '.pdf' THEN 'pdf' WHEN '.hwp' THEN 'hwp' WHEN '.docx' THEN 'docx' WHEN '.doc' THEN 'docx'
    WHEN '.txt' THEN 'txt' WHEN '.xlsx' THEN 'xlsx' WHEN '.xls' THEN 'xlsx' WHEN '.csv' THEN 'csv'
    WHEN '.pptx' THEN 'pptx' WHEN '.ppt' THEN 'pptx' ELSE 'invalid' END AS format FROM f),
errs AS (
  SELECT version_id, 'pdf' AS format FROM pdf_elements WHERE error IS NOT NULL
  UNION SELECT version_id, 'docx' FROM docx_blocks WHERE error IS NOT NULL
  UNION SELECT version_id, 'pptx' FROM slide_runs WHERE error IS NOT NULL
  UNION SELECT version_id, 'hwp' FROM hwp_records WHERE error IS NOT NULL
  UNION SELECT version_id, 'xlsx' FROM sheet_cells WHERE error IS NOT NULL)
SELECT object_id, version_id, object_key, format,
  CASE WHEN content IS NULL THEN 'error'
       WHEN format = 'invalid' OR sfx IN ('.doc', '.ppt', '.xls') THEN 'unsupported'
       WHEN format IN ('txt', 'csv') AND try(decode(content)) IS NULL THEN 'error'
       WHEN EXISTS (SELECT 1 FROM errs WHERE errs.version_id = g.version_id AND errs.format = g.format) THEN 'error'
       ELSE 'ok' END AS status
FROM g
