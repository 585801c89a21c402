SELECT
    coalesce(nullif(channel, ''), 'unknown') AS channel, strftime(event_date, '%Y-%m') AS month,
    mso, content_id, max(title) AS title, count(*) AS plays,
    count(DISTINCT nullif(client_id, '')) AS viewers,
    coalesce(sum(watched_seconds), 0)::BIGINT AS watched_seconds
FROM history
WHERE event_date IS NOT NULL
GROUP BY 1, 2, 3, 4
