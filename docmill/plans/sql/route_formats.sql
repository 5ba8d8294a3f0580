WITH v AS (SELECT DISTINCT version_id, object_key FROM bucket_objects),
s AS (SELECT *, nullif(regexp_extract(object_key, '[^/](\.[^./]+)$', 1), '') AS suffix FROM v)
SELECT version_id, object_key, suffix,
  CASE lower(suffix)
    WHEN '.pdf' THEN 'pdf' WHEN '.hwp' THEN 'hwp' WHEN '.docx' THEN 'docx' WHEN '.doc' THEN 'docx'
    WHEN '.txt' THEN 'txt' WHEN '.xlsx' THEN 'xlsx' WHEN '.xls' THEN 'xlsx' WHEN '.csv' THEN 'csv'
    WHEN '.pptx' THEN 'pptx' WHEN '.ppt' THEN 'pptx' ELSE 'invalid' END AS format,
  coalesce(lower(suffix) IN ('.doc', '.ppt', '.xls'), false) AS legacy
FROM s
