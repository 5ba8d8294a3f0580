WITH e AS (SELECT * FROM pdf_elements WHERE error IS NULL),
l AS (SELECT * FROM e WHERE kind = 'text'),
t AS (SELECT * FROM e WHERE kind = 'table')
SELECT l.version_id, l.page_no, l.seq, l.text FROM l
WHERE NOT EXISTS (
  SELECT 1 FROM t WHERE t.version_id = l.version_id AND t.page_no = l.page_no
    AND t.x0 < l.x0 AND t.top < l.top AND t.x1 > l.x1 AND t.bottom > l.bottom)
