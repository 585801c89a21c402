WITH visits AS (
    SELECT DISTINCT
        client_id, date_trunc('week', event_date)::DATE AS monday,
        min(monday) OVER (PARTITION BY client_id) AS cohort_week
    FROM history
    WHERE event_date IS NOT NULL AND client_id <> ''
),
grid AS (
    SELECT
        cohort_week,
        unnest(generate_series(0, ((SELECT max(monday) FROM visits) - cohort_week) // 7))::INTEGER
            AS weeks_since,
        count(DISTINCT client_id) AS cohort_size
    FROM visits
    GROUP BY cohort_week
)
SELECT grid.*, count(client_id) AS active, count(client_id) / cohort_size AS retention
FROM grid
LEFT JOIN visits
    ON visits.cohort_week = grid.cohort_week AND monday = grid.cohort_week + 7 * weeks_since
GROUP BY grid.cohort_week, weeks_since, cohort_size
