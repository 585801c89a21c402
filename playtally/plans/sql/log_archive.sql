WITH days AS (
    SELECT
        event_date, count(*) FILTER (is_manifest) AS manifests_archived,
        count(*) FILTER (NOT is_manifest) AS segments_archived
    FROM (
        SELECT event_date, true AS is_manifest FROM manifest_log
        UNION ALL SELECT event_date, false FROM segment_log
    )
    WHERE event_date <= DATE '2024-02-28'
    GROUP BY event_date
)
SELECT
    days.*, count(event_time) AS playbacks,
    coalesce(sum(watched_seconds), 0)::BIGINT AS watched_seconds
FROM days LEFT JOIN all_playbacks ON contains(event_time, event_date::VARCHAR)
GROUP BY ALL
