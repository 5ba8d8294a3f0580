WITH good AS (SELECT version_id FROM slide_runs GROUP BY version_id HAVING count(error) = 0),
r AS (SELECT * FROM slide_runs WHERE error IS NULL AND has_text_frame IS DISTINCT FROM false),
docs AS (
  SELECT version_id, string_agg(coalesce(text, '') || chr(13) || chr(10), '' ORDER BY slide_no, shape_no, para_no, run_no) AS text
  FROM r GROUP BY version_id)
SELECT good.version_id, coalesce(docs.text, '') AS text FROM good LEFT JOIN docs USING (version_id)
