SELECT DISTINCT
    content_id, substr(content_id, 7, 2) AS code, bucket,
    folder || '/' || content_id || '/' || content_id || '.xml' AS object_key
FROM manifest_log
LEFT JOIN routes ON routes.code = substr(content_id, 7, 2) AND length(content_id) >= 8
