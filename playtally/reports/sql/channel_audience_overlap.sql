WITH audiences AS (
    SELECT strftime(event_date, '%Y-%m') AS month, channel, list(DISTINCT client_id) AS clients
    FROM history
    WHERE event_date IS NOT NULL AND channel IS NOT NULL AND client_id <> ''
    GROUP BY ALL
)
SELECT
    month, a.channel AS channel_a, b.channel AS channel_b,
    len(a.clients) AS viewers_a, len(b.clients) AS viewers_b,
    len(list_intersect(a.clients, b.clients)) AS shared,
    shared / (viewers_a + viewers_b - shared) AS jaccard
FROM audiences AS a JOIN audiences AS b USING (month)
WHERE a.channel < b.channel
