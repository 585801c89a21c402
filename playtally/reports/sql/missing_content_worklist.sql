SELECT
    content_id, substr(content_id, 7, 2) AS code, bucket,
    folder || '/' || content_id || '/' || content_id || '.xml' AS object_key,
    count(*) AS requests, min(event_date) AS first_day
FROM (FROM manifest_log ANTI JOIN content_catalog USING (content_id))
LEFT JOIN routes ON routes.code = substr(content_id, 7, 2) AND length(content_id) >= 8
GROUP BY 1, 2, 3, 4
