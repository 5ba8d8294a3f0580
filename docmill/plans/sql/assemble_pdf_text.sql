WITH good AS (SELECT version_id FROM pdf_elements GROUP BY version_id HAVING count(error) = 0),
e AS (SELECT * FROM pdf_elements WHERE error IS NULL),
l AS (SELECT * FROM e WHERE kind = 'text'),
t AS (SELECT * FROM e WHERE kind = 'table'),
kept AS (
  SELECT l.* FROM l WHERE NOT EXISTS (
    SELECT 1 FROM t WHERE t.version_id = l.version_id AND t.page_no = l.page_no
      AND t.x0 < l.x0 AND t.top < l.top AND t.x1 > l.x1 AND t.bottom > l.bottom)),
pages AS (
  SELECT version_id, page_no,
    string_agg(coalesce(text, '') || chr(10), '' ORDER BY CAST(trunc(top) AS INTEGER) NULLS FIRST, x0 NULLS FIRST, seq NULLS FIRST) AS piece
  FROM kept GROUP BY version_id, page_no),
-- RE2 has no look-behind: park sentence-ending newlines on a private-use sentinel first.
reflowed AS (
  SELECT version_id, page_no,
    replace(replace(regexp_replace(piece, '([.?!])\n', '\1' || chr(57344), 'g'), chr(10), ' '), chr(57344), chr(10)) AS piece
  FROM pages),
docs AS (
  SELECT version_id, regexp_replace(string_agg(piece, '' ORDER BY page_no NULLS FIRST), '\(cid:[0-9]+\)', '', 'g') AS text
  FROM reflowed GROUP BY version_id)
SELECT good.version_id, coalesce(docs.text, '') AS text FROM good LEFT JOIN docs USING (version_id)
