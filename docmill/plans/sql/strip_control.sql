SELECT version_id, section_no, record_no, regexp_replace(text, '\p{C}', '', 'g') AS text
FROM hwp_records WHERE tag = 67 AND error IS NULL
