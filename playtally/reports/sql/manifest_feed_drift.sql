WITH cells AS (
    SELECT
        event_date,
        unnest([
            'country', 'mso', 'device', 'segment_seconds', 'client_prefix', 'content_prefix', 'code'
        ]) AS field_name,
        unnest([
            country, mso, device, segment_seconds,
            left(client_raw, 2), left(content_raw, 2), substr(content_raw, 9, 2)
        ]) AS value
    FROM manifest_log
    WHERE event_date IS NOT NULL
),
counts AS (
    SELECT
        days.event_date, field_name, value,
        count(*) FILTER (cells.event_date = days.event_date) AS today,
        count(*) FILTER (days.event_date - cells.event_date BETWEEN 1 AND 7) AS last_week,
        count(*) FILTER (cells.event_date < days.event_date) AS earlier
    FROM (SELECT DISTINCT event_date FROM cells) AS days, cells
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        today / sum(today) OVER profile - last_week / nullif(sum(last_week) OVER profile, 0) AS gap
    FROM counts
    WINDOW profile AS (PARTITION BY event_date, field_name)
)
SELECT
    event_date, field_name, sum(today)::BIGINT AS requests,
    coalesce(sum(today) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) FILTER (today > 0) AS distinct_values,
    count(value) FILTER (today > 0 AND earlier = 0) AS new_values,
    sum(abs(gap)) / 2 AS drift
FROM shares
GROUP BY ALL
