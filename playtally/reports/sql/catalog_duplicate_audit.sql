SELECT
    content_id, count(*) AS copies, count(DISTINCT c) AS versions,
    list_filter([
        CASE WHEN count(DISTINCT [content_type]) > 1 THEN 'content_type' END,
        CASE WHEN count(DISTINCT [channel]) > 1 THEN 'channel' END,
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [series_title]) > 1 THEN 'series_title' END,
        CASE WHEN count(DISTINCT [release_year]) > 1 THEN 'release_year' END,
        CASE WHEN count(DISTINCT [season]) > 1 THEN 'season' END,
        CASE WHEN count(DISTINCT [episode]) > 1 THEN 'episode' END,
        CASE WHEN count(DISTINCT [genre]) > 1 THEN 'genre' END,
        CASE WHEN count(DISTINCT [rating]) > 1 THEN 'rating' END,
        CASE WHEN count(DISTINCT [duration_seconds]) > 1 THEN 'duration_seconds' END
    ], lambda name: name IS NOT NULL) AS differing,
    (SELECT count(*) FROM manifest_log AS m WHERE m.content_id = c.content_id) AS requests
FROM content_catalog AS c
WHERE content_id IS NOT NULL
GROUP BY content_id
HAVING count(*) > 1
