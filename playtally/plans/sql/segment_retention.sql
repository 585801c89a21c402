SELECT
    manifest_id, count(*) AS segments_left,
    min(event_time) AS least_time, max(event_time) AS greatest_time
FROM segments
WHERE contains(event_time, '2024-02-28') IS NOT TRUE
GROUP BY manifest_id
