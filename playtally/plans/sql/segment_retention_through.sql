SELECT
    event_date,
    count(*) AS segments_before,
    count(*) FILTER (event_date < DATE '2024-02-28' OR contains(event_time, '2024-02-28'))
        AS segments_deleted,
    segments_before - segments_deleted AS segments_left
FROM segment_log
GROUP BY event_date
