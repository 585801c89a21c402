SELECT
    event_date, (3 - grouping(country) - grouping(mso) - grouping(device))::INTEGER AS depth,
    country, mso, device, count(*) AS plays, count(DISTINCT nullif(client_id, '')) AS viewers,
    coalesce(sum(watched_seconds), 0)::BIGINT AS watched_seconds
FROM history
WHERE event_date IS NOT NULL
GROUP BY event_date, ROLLUP (country, mso, device)
