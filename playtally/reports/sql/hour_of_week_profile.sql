WITH cut AS (
    SELECT
        country, moment, moment + to_seconds(watched_seconds) AS ends,
        unnest(range(date_trunc('hour', moment), ends, INTERVAL 1 HOUR)) AS hour_start
    FROM history
    WHERE moment IS NOT NULL AND watched_seconds > 0
)
SELECT
    country, isodow(hour_start)::INTEGER AS weekday, hour(hour_start)::INTEGER AS hour_of_day,
    count(*) FILTER (moment >= hour_start) AS starts,
    sum(date_diff(
        'second', greatest(moment, hour_start), least(ends, hour_start + INTERVAL 1 HOUR)
    ))::BIGINT AS watched_seconds
FROM cut
GROUP BY ALL
