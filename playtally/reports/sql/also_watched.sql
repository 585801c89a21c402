WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS audience
    FROM (
        SELECT DISTINCT content_id, client_id
        FROM playback_history
        WHERE content_id IS NOT NULL AND client_id <> ''
    )
),
pairs AS (
    SELECT
        a.content_id, b.content_id AS other_id, count(*) AS shared,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM views AS a JOIN views AS b ON a.client_id = b.client_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.audience, b.audience
)
SELECT
    content_id,
    row_number() OVER (PARTITION BY content_id ORDER BY jaccard DESC, other_id)::INTEGER AS place,
    other_id, shared, jaccard
FROM pairs
WHERE shared >= 2
QUALIFY place <= 5
