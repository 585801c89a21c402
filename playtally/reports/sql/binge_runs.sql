WITH steps AS (
    SELECT
        *, episode = lag(episode) OVER in_order + 1
            AND moment <= lag(moment) OVER in_order + INTERVAL 7200 SECOND AS carries_on
    FROM (SELECT DISTINCT * FROM episode_plays WHERE moment IS NOT NULL)
    WINDOW in_order AS (PARTITION BY client_id, series_title, season ORDER BY moment, episode)
),
numbered AS (
    SELECT *, count(*) FILTER (carries_on IS NOT TRUE)
        OVER (PARTITION BY client_id, series_title, season ORDER BY moment, episode) AS run
    FROM steps
)
SELECT
    client_id, series_title, season, min(moment) AS started, min(episode) AS first_episode,
    max(moment) AS last_started, count(*) AS episodes
FROM numbered
GROUP BY client_id, series_title, season, run
HAVING count(*) >= 3
