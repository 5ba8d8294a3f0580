SELECT version_id, section_no, record_no, regexp_replace(text, '[\x{4e00}-\x{9fff}]+', '', 'g') AS text
FROM hwp_records WHERE tag = 67 AND error IS NULL
