WITH plays AS (
    SELECT DISTINCT client_id, country, moment, start_second, watched_seconds
    FROM history
    WHERE moment IS NOT NULL AND watched_seconds > 0 AND client_id <> '' AND country <> ''
),
judged AS (
    SELECT *, EXISTS (
        FROM plays AS other
        WHERE other.client_id = p.client_id AND other.country <> p.country
            AND other.start_second <= p.start_second
            AND p.start_second < other.start_second + other.watched_seconds
    ) AS clashing
    FROM plays AS p
)
SELECT
    client_id, count(*) AS plays, count(DISTINCT country) AS countries,
    count(*) FILTER (clashing) AS clashes, min(moment) FILTER (clashing) AS first_clash
FROM judged
GROUP BY client_id
HAVING clashes > 0
