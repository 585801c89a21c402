SELECT DISTINCT content_id, folder || '/' || content_id || '/' || content_id || '.xml' AS object_key
FROM content_catalog
LEFT JOIN routes ON code = substr(content_id, 7, 2) AND length(content_id) >= 8
