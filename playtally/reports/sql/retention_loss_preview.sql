WITH counted AS (
    SELECT
        manifest_id, count(*) AS watched,
        count(*) FILTER (contains(event_time, '2024-02-28')) AS expiring
    FROM segments
    GROUP BY manifest_id
),
listings AS (SELECT content_id, count(*) AS times FROM content_catalog GROUP BY content_id)
SELECT
    target_date, count(*) FILTER (expiring > 0) AS manifests_affected,
    coalesce(sum(watched * seconds_each * coalesce(times, 1)), 0)::BIGINT AS watched_seconds,
    coalesce(sum(expiring * seconds_each * coalesce(times, 1)), 0)::BIGINT AS expiring_seconds
FROM manifest_log JOIN dates_named USING (event_time) JOIN counted USING (manifest_id)
LEFT JOIN listings USING (content_id)
WHERE NOT EXISTS (FROM history WHERE history.event_date = target_date)
GROUP BY target_date
HAVING manifests_affected > 0
