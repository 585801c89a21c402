WITH RECURSIVE plays AS (
    SELECT DISTINCT client_id, moment, content_id
    FROM history
    WHERE moment IS NOT NULL AND content_id IS NOT NULL AND client_id <> ''
),
moves AS (
    SELECT
        lag(content_id) OVER (PARTITION BY client_id ORDER BY moment, content_id) AS origin,
        content_id
    FROM plays
    QUALIFY origin <> content_id
),
nodes AS (
    SELECT
        content_id, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE moves.content_id = p.content_id) AS inflow,
        (SELECT count(*) FROM moves WHERE moves.origin = p.content_id) AS outflow
    FROM (SELECT DISTINCT content_id FROM plays) AS p
),
scores AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, content_id, n, inflow, outflow,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(outflow = 0, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT moves.content_id, sum(score / outflow) AS received
        FROM moves JOIN scores ON scores.content_id = origin
        GROUP BY ALL
    ) USING (content_id)
    WHERE step < 20
)
SELECT content_id, inflow, score FROM scores WHERE step = 20
