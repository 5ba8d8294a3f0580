WITH v AS (SELECT DISTINCT version_id, object_key, content FROM bucket_objects
           WHERE lower(regexp_extract(object_key, '[^/](\.[^./]+)$', 1)) = '.txt'),
t AS (SELECT version_id, regexp_replace(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text FROM v)
-- RE2 has no look-behind: park sentence-ending newlines on a private-use sentinel first.
SELECT version_id,
  replace(replace(regexp_replace(text, '([.?!])\n', '\1' || chr(57344), 'g'), chr(10), ' '), chr(57344), chr(10)) AS reflowed
FROM t WHERE text IS NOT NULL
