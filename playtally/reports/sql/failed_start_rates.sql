SELECT
    event_date, mso, device, count(*) AS requests,
    count(*) - count(played.manifest_id) AS failed, failed / requests AS failed_rate
FROM manifest_log AS m
LEFT JOIN (SELECT DISTINCT manifest_id FROM segments) AS played
    ON played.manifest_id = m.manifest_id
WHERE m.manifest_id IS NOT NULL AND event_date IN (SELECT event_date FROM segment_log)
GROUP BY event_date, mso, device
