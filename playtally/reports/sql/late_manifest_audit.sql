SELECT
    manifest_id, event_time, country, mso, device, client_raw, content_raw, segment_seconds,
    count(*) AS copies
FROM manifest_log AS m
WHERE event_date IN (SELECT event_date FROM history) AND NOT EXISTS (
    FROM playback_history AS p
    WHERE p.event_time = m.event_time
        AND (p.country, p.mso, p.device, p.client_id, p.content_id)
            IS NOT DISTINCT FROM (m.country, m.mso, m.device, m.client_id, m.content_id)
)
GROUP BY ALL
