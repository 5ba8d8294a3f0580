WITH t AS (SELECT * FROM pdf_elements WHERE error IS NULL AND kind = 'table'),
r AS (SELECT version_id, page_no, seq, grid, i FROM t, range(1, len(grid) + 1) g(i))
SELECT version_id, page_no, seq, CAST(i - 1 AS INTEGER) AS row_no,
  CASE WHEN i = 1 THEN grid[i]
       ELSE list_transform(grid[i], lambda c: replace(replace(c, chr(0), ''), 'Ÿ', '*')) END AS cells
FROM r
