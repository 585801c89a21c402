WITH moments AS (
    SELECT
        manifest_id, moment, count(*) AS requests,
        moment - lag(moment) OVER (PARTITION BY manifest_id ORDER BY moment) AS gap
    FROM segment_log
    WHERE manifest_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY manifest_id, moment
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 120 SECOND)
        OVER (PARTITION BY manifest_id ORDER BY moment) AS burst
    FROM moments
)
SELECT
    manifest_id, min(moment) AS first_time, max(moment) AS last_time,
    sum(requests)::BIGINT AS requests
FROM numbered
GROUP BY manifest_id, burst
