WITH plays AS (FROM history WHERE moment IS NOT NULL AND watched_seconds > 0),
starts AS (SELECT country, moment, start_second, count(*) AS plays FROM plays GROUP BY ALL),
loads AS (
    SELECT s.country, s.moment, s.plays, count(*) AS running
    FROM starts AS s
    JOIN plays AS p ON p.country IS NOT DISTINCT FROM s.country
        AND p.start_second <= s.start_second AND s.start_second < p.start_second + watched_seconds
    GROUP BY ALL
)
SELECT
    country, moment::DATE AS event_date, sum(plays)::BIGINT AS plays, max(running) AS peak,
    first(moment ORDER BY running DESC, moment) AS peak_time
FROM loads
GROUP BY ALL
