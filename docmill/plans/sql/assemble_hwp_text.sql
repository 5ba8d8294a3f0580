WITH good AS (SELECT version_id FROM hwp_records GROUP BY version_id HAVING count(error) = 0),
r AS (SELECT * FROM hwp_records WHERE error IS NULL),
sections AS (
  SELECT version_id, section_no,
    coalesce(string_agg(
      CASE WHEN tag = 67 THEN regexp_replace(regexp_replace(coalesce(text, ''), '[\x{4e00}-\x{9fff}]+', '', 'g'), '\p{C}', '', 'g') || chr(10) END,
      '' ORDER BY record_no), '') || chr(10) AS piece
  FROM r GROUP BY version_id, section_no),
docs AS (SELECT version_id, string_agg(piece, '' ORDER BY section_no) AS text FROM sections GROUP BY version_id)
SELECT good.version_id, coalesce(docs.text, '') AS text FROM good LEFT JOIN docs USING (version_id)
