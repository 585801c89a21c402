WITH lengths AS (
    SELECT manifest_id, min(seconds_each) AS seconds_each
    FROM manifest_log
    WHERE seconds_each > 0
    GROUP BY ALL
),
gaps AS (
    SELECT manifest_id, date_diff('second', lag(moment) OVER timeline, moment) AS gap
    FROM (SELECT DISTINCT manifest_id, moment FROM segment_log WHERE moment IS NOT NULL)
    WINDOW timeline AS (PARTITION BY manifest_id ORDER BY moment)
)
SELECT
    manifest_id, count(*) AS moments,
    count(*) FILTER (gap > 2 * seconds_each AND gap <= 120) AS stalls,
    coalesce(sum(gap - seconds_each) FILTER (gap > 2 * seconds_each AND gap <= 120), 0)::BIGINT
        AS stall_seconds,
    count(*) FILTER (gap > 2 * seconds_each AND gap > 120) AS pauses,
    max(gap) AS longest_gap
FROM gaps JOIN lengths USING (manifest_id)
GROUP BY manifest_id
