SELECT DISTINCT version_id, object_id, object_key, etag, size_bytes, modified_at, listed_at FROM bucket_objects
