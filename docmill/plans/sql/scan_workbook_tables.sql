WITH bad AS (SELECT version_id, min(error) AS error FROM sheet_cells WHERE error IS NOT NULL GROUP BY version_id),
s AS (SELECT * FROM sheet_cells WHERE error IS NULL AND sheet_no = 0 AND version_id NOT IN (SELECT version_id FROM bad)),
w AS (SELECT version_id, max(col_no) + 1 AS width FROM s GROUP BY version_id),
r AS (SELECT DISTINCT version_id, row_no FROM s),
grid AS (
  SELECT r.version_id, r.row_no, g.c,
    (SELECT min(value) FROM s WHERE s.version_id = r.version_id AND s.row_no = r.row_no AND s.col_no = g.c) AS value
  FROM r JOIN w USING (version_id), range(0, greatest(w.width, 1)) g(c))
SELECT version_id, row_no, list(value ORDER BY c) AS cells, CAST(NULL AS VARCHAR) AS error FROM grid GROUP BY version_id, row_no
UNION ALL
SELECT version_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR[]), error FROM bad
