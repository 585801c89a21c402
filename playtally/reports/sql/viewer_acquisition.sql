WITH visits AS (
    SELECT
        client_id, moment::DATE AS day,
        first(content_id ORDER BY moment, content_id NULLS LAST) AS content_id
    FROM history
    WHERE moment IS NOT NULL AND watched_seconds > 0 AND client_id <> ''
    GROUP BY ALL
),
arrivals AS (
    SELECT
        own.content_id,
        bool_or(other.day < own.day) AS was_known,
        bool_or(other.day - own.day BETWEEN 1 AND 14) AS came_again
    FROM visits AS own JOIN visits AS other USING (client_id)
    WHERE own.day BETWEEN (SELECT min(day) + 14 FROM visits) AND (SELECT max(day) - 14 FROM visits)
    GROUP BY client_id, own.day, own.content_id
    HAVING NOT bool_or(own.day - other.day BETWEEN 1 AND 14)
)
SELECT
    content_id, count(*) FILTER (NOT was_known) AS new_clients,
    count(*) FILTER (was_known) AS comebacks, count(*) FILTER (came_again) AS stayed
FROM arrivals
GROUP BY content_id
