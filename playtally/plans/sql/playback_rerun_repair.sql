WITH counted AS (
    SELECT *, count(*) AS copies FROM history WHERE event_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT
        event_date, sum(copies) AS rows_before, sum(watched_seconds::HUGEINT * copies) AS watched,
        list_reduce(list(DISTINCT copies), lambda a, b: gcd(a, b)) AS loads
    FROM counted
    GROUP BY event_date
),
calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
        AS event_date
    FROM days
)
SELECT
    event_date, coalesce(rows_before, 0)::BIGINT AS rows_before, coalesce(loads, 0) AS loads,
    coalesce(rows_before // loads, 0)::BIGINT AS rows_after,
    coalesce(watched // loads, 0)::BIGINT AS watched_seconds
FROM calendar LEFT JOIN days USING (event_date)
