WITH latest AS (
    FROM history
    WHERE moment IS NOT NULL AND client_id <> '' AND content_id IS NOT NULL
        AND watched_seconds IS NOT NULL AND duration_seconds > 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_id, content_id
        ORDER BY moment DESC, watched_seconds DESC, duration_seconds DESC
    )
)
SELECT
    client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY moment DESC, content_id)::INTEGER AS place,
    content_id, moment AS last_played, watched_seconds, duration_seconds
FROM latest
WHERE watched_seconds > 0 AND 10 * watched_seconds::HUGEINT < 9 * duration_seconds::HUGEINT
QUALIFY place <= 5
