WITH good AS (SELECT version_id FROM docx_blocks GROUP BY version_id HAVING count(error) = 0),
b AS (SELECT * FROM docx_blocks WHERE error IS NULL),
pieces AS (
  SELECT version_id, block_no, 0 AS row_no, coalesce(text, '') || chr(10) AS piece FROM b WHERE kind = 'paragraph'
  UNION ALL
  SELECT version_id, block_no, row_no,
    string_agg(coalesce(text, ''), '|' ORDER BY cell_no, para_no) || chr(10) AS piece
  FROM b WHERE kind = 'table' GROUP BY version_id, block_no, row_no),
docs AS (SELECT version_id, string_agg(piece, '' ORDER BY block_no, row_no) AS text FROM pieces GROUP BY version_id)
SELECT good.version_id, coalesce(docs.text, '') AS text FROM good LEFT JOIN docs USING (version_id)
