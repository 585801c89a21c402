SELECT
    client_id, count(*) AS plays, sum(watched_seconds)::BIGINT AS watched_seconds,
    min(event_date) AS first_day, max(event_date) AS last_day
FROM (FROM playback_history UNION ALL FROM day_playbacks) LEFT JOIN readings USING (event_time)
WHERE watched_seconds > 0 AND client_id <> ''
GROUP BY client_id
