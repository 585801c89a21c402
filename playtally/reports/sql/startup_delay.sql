WITH delays AS (
    SELECT mso, device, date_diff('second', m.moment, s.moment) AS delay
    FROM manifest_log AS m
    ASOF JOIN segment_log AS s ON s.manifest_id = m.manifest_id AND m.moment <= s.moment
),
ranked AS (
    SELECT
        *, count(*) OVER (PARTITION BY mso, device ORDER BY delay) AS up_to,
        count(*) OVER (PARTITION BY mso, device) AS starts
    FROM delays
)
SELECT
    mso, device, starts,
    min(delay) FILTER (100 * up_to >= 50 * starts) AS p50_seconds,
    min(delay) FILTER (100 * up_to >= 95 * starts) AS p95_seconds,
    max(delay) AS max_seconds
FROM ranked
GROUP BY mso, device, starts
