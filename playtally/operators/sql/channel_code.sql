SELECT substr(content_id, 7, 2) AS code, count(DISTINCT [content_id]) AS contents,
    count(*) AS requests
FROM manifest_log
GROUP BY ALL
