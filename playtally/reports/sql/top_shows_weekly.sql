WITH shows AS (
    SELECT
        date_trunc('week', event_date)::DATE AS week_start, country, content_type,
        CASE content_type WHEN 'episode' THEN series_title WHEN 'movie' THEN title END AS show_name,
        coalesce(sum(watched_seconds), 0)::BIGINT AS watched_seconds,
        count(DISTINCT nullif(client_id, '')) AS viewers
    FROM history
    WHERE event_date IS NOT NULL AND show_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start, country,
    row_number() OVER (
        PARTITION BY week_start, country ORDER BY watched_seconds DESC, content_type, show_name
    )::INTEGER AS place,
    content_type, show_name, watched_seconds, viewers
FROM shows
QUALIFY place <= 10
