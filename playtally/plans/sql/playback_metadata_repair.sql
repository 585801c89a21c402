WITH known AS (
    SELECT * FROM (SELECT DISTINCT * FROM content_catalog)
    QUALIFY count(*) OVER (PARTITION BY content_id) = 1
),
marked AS (
    SELECT *, coalesce(content_type, channel, title, series_title, release_year, season, episode,
        genre, rating, duration_seconds::VARCHAR) IS NULL AS is_bare
    FROM playback_history
)
SELECT * EXCLUDE (is_bare) FROM marked WHERE NOT is_bare
UNION ALL
SELECT
    event_time, country, mso, device, client_id, marked.content_id, known.* EXCLUDE (content_id),
    watched_seconds
FROM marked LEFT JOIN known ON known.content_id = marked.content_id
WHERE is_bare
