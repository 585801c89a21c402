SELECT
    log_name, event_date, count(*) AS requests, count(DISTINCT manifest_id) AS manifest_ids,
    count(*) - count(manifest_id) AS without_id
FROM (
    SELECT 'manifests' AS log_name, event_date, manifest_id FROM manifest_log
    UNION ALL
    SELECT 'segments', event_date, manifest_id FROM segment_log
)
GROUP BY ALL
