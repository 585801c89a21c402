WITH pairs AS (
    SELECT manifest_id, content_id, min(seconds_each) AS seconds_each
    FROM manifest_log
    WHERE seconds_each > 0
    GROUP BY ALL
),
durations AS (
    SELECT content_id, max(duration_seconds) AS duration_seconds
    FROM content_catalog
    WHERE duration_seconds > 0
    GROUP BY ALL
),
played AS (SELECT manifest_id, count(*) AS segment_rows FROM segments GROUP BY ALL)
SELECT
    manifest_id, content_id, segment_rows, segment_rows * seconds_each AS watched_seconds,
    duration_seconds, watched_seconds / duration_seconds AS times_over
FROM pairs JOIN durations USING (content_id) JOIN played USING (manifest_id)
WHERE watched_seconds > 2 * duration_seconds::HUGEINT
