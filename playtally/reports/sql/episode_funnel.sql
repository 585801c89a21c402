WITH views AS (SELECT DISTINCT series_title, season, episode, client_id FROM episode_plays),
episodes AS (
    SELECT
        series_title, season, episode, count(*) AS viewers,
        lead(episode) OVER in_order AS next_episode, first(count(*)) OVER in_order AS opener
    FROM views
    GROUP BY series_title, season, episode
    WINDOW in_order AS (PARTITION BY series_title, season ORDER BY episode)
)
SELECT
    series_title, season, episode, viewers, next_episode,
    CASE WHEN next_episode IS NOT NULL THEN (
        SELECT count(*)
        FROM views AS a JOIN views AS b USING (series_title, season, client_id)
        WHERE a.series_title = e.series_title AND a.season = e.season
            AND a.episode = e.episode AND b.episode = e.next_episode
    ) END AS continued,
    viewers / opener AS share_of_first
FROM episodes AS e
