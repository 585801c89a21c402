SELECT manifest_id, event_date, count(*) AS requests
FROM (SELECT DISTINCT * FROM segment_log)
GROUP BY ALL
