WITH weekly AS (
    SELECT
        date_trunc('week', event_date)::DATE AS week_start, content_id,
        count(DISTINCT client_id) AS viewers
    FROM history
    WHERE event_date IS NOT NULL AND content_id IS NOT NULL AND client_id <> ''
    GROUP BY ALL
),
gains AS (
    SELECT
        later.*, coalesce(earlier.viewers, 0) AS previous_viewers,
        later.viewers - previous_viewers AS gain
    FROM weekly AS later
    LEFT JOIN weekly AS earlier
        ON earlier.content_id = later.content_id AND earlier.week_start = later.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, content_id)::INTEGER AS place,
    content_id, viewers, previous_viewers, gain
FROM gains
WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY place <= 20
