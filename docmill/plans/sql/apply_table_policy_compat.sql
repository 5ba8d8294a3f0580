WITH e AS (SELECT * FROM pdf_elements WHERE error IS NULL),
l AS (SELECT * FROM e WHERE kind = 'text'),
t AS (SELECT * FROM e WHERE kind = 'table'),
kept AS (
  SELECT l.* FROM l WHERE NOT EXISTS (
    SELECT 1 FROM t WHERE t.seq = 0 AND t.version_id = l.version_id AND t.page_no = l.page_no
      AND t.x0 < l.x0 AND t.top < l.top AND t.x1 > l.x1 AND t.bottom > l.bottom)
  UNION ALL SELECT * FROM t),
y AS (SELECT *, CAST(trunc(top) AS INTEGER) AS y FROM kept),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_id, page_no, y ORDER BY kind = 'text' DESC, seq DESC) AS rn FROM y)
  WHERE rn = 1),
p AS (SELECT *, count(*) FILTER (WHERE kind = 'table') OVER (PARTITION BY version_id, page_no) AS n_tables FROM s)
SELECT version_id, page_no, seq, text FROM p WHERE n_tables = 0 AND kind = 'text'
