SELECT version_id, page_no, seq, regexp_replace(text, '\(cid:[0-9]+\)', '', 'g') AS text
FROM pdf_elements WHERE error IS NULL AND kind = 'text'
