-- Page assembly: runs of text lines between tables are reflowed; a table is its
-- Markdown between newlines; markers are removed last.  RE2 has no look-behind, so
-- sentence-ending newlines are parked on a private-use sentinel while reflowing.
WITH good AS (SELECT version_id FROM pdf_elements GROUP BY version_id HAVING count(error) = 0),
e AS (SELECT * FROM pdf_elements WHERE error IS NULL),
l AS (SELECT * FROM e WHERE kind = 'text'),
t AS (SELECT * FROM e WHERE kind = 'table'),
kept AS (
  SELECT l.* FROM l WHERE NOT EXISTS (
    SELECT 1 FROM t WHERE t.seq = 0 AND t.version_id = l.version_id AND t.page_no = l.page_no
      AND t.x0 < l.x0 AND t.top < l.top AND t.x1 > l.x1 AND t.bottom > l.bottom)
  UNION ALL SELECT * FROM t),
b AS (SELECT *, CAST(trunc(top) AS INTEGER) AS y FROM kept),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY version_id, page_no, y ORDER BY kind = 'text' DESC, seq DESC) AS rn FROM b)
  WHERE rn = 1),
p AS (
  SELECT *, count(*) FILTER (WHERE kind = 'table') OVER (PARTITION BY version_id, page_no) AS n_tables,
    max(y) FILTER (WHERE kind = 'table') OVER (PARTITION BY version_id, page_no) AS last_table_y
  FROM s),
kept_blocks AS (SELECT * FROM p WHERE n_tables = 0 AND kind = 'text'),
numbered AS (
  SELECT *, count(*) FILTER (WHERE kind = 'table') OVER (
      PARTITION BY version_id, page_no ORDER BY y NULLS FIRST, x0 NULLS FIRST, kind, seq NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
  FROM kept_blocks),
text_runs AS (
  SELECT version_id, page_no, run AS k, 0 AS is_table,
    replace(replace(regexp_replace(
      string_agg(coalesce(text, '') || chr(10), '' ORDER BY y NULLS FIRST, x0 NULLS FIRST, kind, seq NULLS FIRST),
      '([.?!])\n', '\1' || chr(57344), 'g'), chr(10), ' '), chr(57344), chr(10)) AS piece
  FROM numbered WHERE kind = 'text' GROUP BY version_id, page_no, run),
table_pieces AS (
  SELECT version_id, page_no, run AS k, 1 AS is_table, chr(10) || (SELECT array_to_string(list_concat(
        ['| ' || array_to_string(list_concat([''], list_transform(coalesce(g[1], []), lambda x: replace(replace(coalesce(x, ''), chr(10), ' '), '|', '\|'))), ' | ') || ' |',
         '|' || repeat('---|', len(coalesce(g[1], [])) + 1)],
        list_transform(list_slice(g, 2, len(g)), lambda row, i:
          '| ' || array_to_string(list_concat([CAST(i - 1 AS VARCHAR)],
            list_transform(list_concat(coalesce(row, []), list_transform(range(greatest(len(coalesce(g[1], [])) - len(coalesce(row, [])), 0)), lambda k: '')),
              lambda x: replace(replace(coalesce(x, ''), chr(10), ' '), '|', '\|'))), ' | ') || ' |')), chr(10))
      FROM (SELECT list_transform(coalesce(grid, []), lambda row, i: CASE WHEN i = 1 THEN row ELSE list_transform(row, lambda x: CASE WHEN x = chr(0) THEN '' WHEN x = 'Ÿ' THEN '*' ELSE x END) END) AS g)) || chr(10) AS piece
  FROM numbered WHERE kind = 'table'),
pages AS (
  SELECT version_id, page_no, regexp_replace(string_agg(piece, '' ORDER BY k, is_table), '\(cid:[0-9]+\)', '', 'g') AS piece
  FROM (SELECT * FROM text_runs UNION ALL SELECT * FROM table_pieces) GROUP BY version_id, page_no),
docs AS (SELECT version_id, string_agg(piece, '' ORDER BY page_no NULLS FIRST) AS text FROM pages GROUP BY version_id)
SELECT good.version_id, coalesce(docs.text, '') AS text FROM good LEFT JOIN docs USING (version_id)
