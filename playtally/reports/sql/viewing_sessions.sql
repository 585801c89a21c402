WITH plays AS (
    SELECT *, start_second - max(start_second + watched_seconds) OVER (
        PARTITION BY client_id ORDER BY moment
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ) AS idle
    FROM history
    WHERE moment IS NOT NULL AND client_id <> '' AND watched_seconds > 0
),
placed AS (
    SELECT *, max(moment) FILTER (idle IS NULL OR idle > 1800)
        OVER (PARTITION BY client_id ORDER BY moment) AS session_start
    FROM plays
)
SELECT
    client_id, session_start, max(moment + to_seconds(watched_seconds)) AS session_end,
    count(*) AS plays, count(DISTINCT content_id) AS contents,
    sum(watched_seconds)::BIGINT AS watched_seconds
FROM placed
GROUP BY client_id, session_start
