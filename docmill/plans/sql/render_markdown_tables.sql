WITH t AS (SELECT version_id, page_no, seq, coalesce(grid, []) AS grid FROM pdf_elements WHERE error IS NULL AND kind = 'table'),
c AS (
  SELECT version_id, page_no, seq,
    list_transform(grid, lambda row, i: CASE WHEN i = 1 THEN row
      ELSE list_transform(row, lambda x: replace(replace(x, chr(0), ''), 'Ÿ', '*')) END) AS g
  FROM t),
h AS (SELECT *, coalesce(g[1], []) AS header, len(coalesce(g[1], [])) AS n FROM c),
lines AS (
  SELECT version_id, page_no, seq,
    list_concat(
      ['| ' || array_to_string(list_concat([''], list_transform(header, lambda x: replace(replace(coalesce(x, ''), chr(10), ' '), '|', '\|'))), ' | ') || ' |',
       '|' || repeat('---|', n + 1)],
      list_transform(list_slice(g, 2, len(g)), lambda row, i:
        '| ' || array_to_string(list_concat([CAST(i - 1 AS VARCHAR)],
          list_transform(list_concat(coalesce(row, []), list_transform(range(greatest(n - len(coalesce(row, [])), 0)), lambda k: '')),
            lambda x: replace(replace(coalesce(x, ''), chr(10), ' '), '|', '\|'))), ' | ') || ' |')) AS ls
  FROM h)
SELECT version_id, page_no, seq, array_to_string(ls, chr(10)) AS markdown FROM lines
