WITH visits AS (
    SELECT DISTINCT
        client_id, event_date AS visit, min(event_date) OVER (PARTITION BY client_id) AS joined
    FROM history
    WHERE event_date IS NOT NULL AND client_id <> ''
),
calendar AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS event_date
    FROM visits
)
SELECT
    event_date,
    count(DISTINCT client_id) FILTER (visit = event_date) AS active_1d,
    count(DISTINCT client_id) FILTER (visit > event_date - 7) AS active_7d,
    count(DISTINCT client_id) AS active_28d,
    count(DISTINCT client_id) FILTER (joined = event_date) AS new_clients
FROM calendar LEFT JOIN visits ON visit BETWEEN event_date - 27 AND event_date
GROUP BY event_date
