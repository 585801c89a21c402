WITH booked AS (
    SELECT
        manifest_id, min(event_date) AS manifest_day,
        min(seconds_each) FILTER (seconds_each > 0) AS seconds_each
    FROM manifest_log
    GROUP BY manifest_id
)
SELECT
    manifest_day, event_date AS segment_day, count(DISTINCT manifest_id) AS manifest_ids,
    count(*) AS segment_rows, coalesce(sum(seconds_each), 0)::BIGINT AS watched_seconds
FROM segment_log JOIN booked USING (manifest_id)
GROUP BY ALL
