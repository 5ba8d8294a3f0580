SELECT DISTINCT version_id, object_id, object_key, size_bytes, etag, modified_at, listed_at, content,
  content IS NOT NULL AS fetched
FROM bucket_objects
