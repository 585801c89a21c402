WITH counts AS (
    SELECT date_trunc('hour', moment) AS hour_start, content_id, count(*) AS requests
    FROM manifest_log
    WHERE moment IS NOT NULL AND content_id <> ''
    GROUP BY ALL
)
SELECT
    hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, content_id)::INTEGER
        AS place,
    content_id,
    (SELECT max(title) FROM content_catalog AS c WHERE c.content_id = counts.content_id) AS title,
    requests
FROM counts
QUALIFY place <= 5
