WITH totals AS (
    SELECT
        c.content_id, count(p.content_id) AS plays,
        coalesce(sum(watched_seconds) FILTER (watched_seconds > 0), 0)::BIGINT AS watched_seconds
    FROM (SELECT DISTINCT content_id FROM content_catalog WHERE content_id IS NOT NULL) AS c
    LEFT JOIN playback_history AS p ON p.content_id = c.content_id
    GROUP BY c.content_id
)
SELECT
    *, row_number() OVER ranking AS place,
    sum(watched_seconds) OVER ranking / nullif(sum(watched_seconds) OVER (), 0) AS cumulative_share
FROM totals
WINDOW ranking AS (ORDER BY watched_seconds DESC, content_id)
