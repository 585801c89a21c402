SELECT
    time_bucket(INTERVAL 5 MINUTE, moment) AS window_start, count(*) AS requests,
    count(DISTINCT manifest_id) AS active_manifests
FROM segment_log
WHERE moment IS NOT NULL
GROUP BY ALL
