WITH days AS (
    SELECT
        target_date,
        (SELECT count(*) FROM manifests WHERE contains(event_time, target_date::VARCHAR))
            AS manifests_found,
        (SELECT count(*) FROM segments WHERE contains(event_time, target_date::VARCHAR))
            AS segments_found
    FROM (SELECT DATE '2024-02-23' + n::INTEGER AS target_date FROM range(8) AS offsets (n))
),
judged AS (
    SELECT
        target_date,
        if(manifests_found > 0 AND segments_found = 0, 'refused', 'written') AS status,
        manifests_found, segments_found
    FROM days
),
kept AS (
    SELECT target_date, watched_seconds
    FROM judged JOIN history ON event_date = target_date
    WHERE status = 'refused'
    UNION ALL
    SELECT target_date, watched_seconds
    FROM judged JOIN all_playbacks ON contains(event_time, target_date::VARCHAR)
    WHERE status = 'written'
)
SELECT
    judged.*, count(kept.target_date) AS playbacks,
    coalesce(sum(watched_seconds), 0)::BIGINT AS watched_seconds
FROM judged LEFT JOIN kept ON kept.target_date = judged.target_date
GROUP BY ALL
