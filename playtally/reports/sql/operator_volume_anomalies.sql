WITH counted AS (
    SELECT mso, event_date, count(*) AS n
    FROM history
    WHERE mso IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
),
days AS (SELECT event_date, sum(n) AS day_plays FROM counted GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(DISTINCT mso) FROM counted)) AS mso FROM days),
shares AS (
    SELECT
        mso, event_date, coalesce(n, 0) AS plays, plays / day_plays AS share,
        median(share) OVER (PARTITION BY mso) AS usual_share
    FROM grid LEFT JOIN counted USING (mso, event_date)
)
SELECT * EXCLUDE (spread), spread > 0 AND abs(share - usual_share) > 5 * spread AS anomalous
FROM (SELECT *, median(abs(share - usual_share)) OVER (PARTITION BY mso) AS spread FROM shares)
