WITH e AS (SELECT *, CAST(trunc(top) AS INTEGER) AS y FROM pdf_elements WHERE error IS NULL AND kind IN ('text', 'table'))
SELECT version_id, page_no, kind, seq, y,
  CAST(row_number() OVER (PARTITION BY version_id, page_no ORDER BY y NULLS FIRST, x0 NULLS FIRST, kind, seq NULLS FIRST) - 1 AS INTEGER) AS block_no
FROM e
