WITH reported AS (
    SELECT mso, coalesce(sum(watched_seconds), 0)::BIGINT AS reported_seconds
    FROM day_playbacks
    GROUP BY mso
),
unrepeated AS (
    SELECT mso, sum(seconds_each)::BIGINT AS watched
    FROM (SELECT DISTINCT * FROM manifest_log WHERE contains(event_time, '2024-03-01'))
    JOIN (SELECT DISTINCT * FROM segments) USING (manifest_id)
    GROUP BY mso
)
SELECT
    reported.*, coalesce(watched, 0) AS single_seconds,
    reported_seconds - single_seconds AS excess_seconds
FROM reported LEFT JOIN unrepeated ON reported.mso IS NOT DISTINCT FROM unrepeated.mso
