WITH checked AS (
    SELECT
        manifest_id, event_time, country, mso, device, client_raw, content_raw, segment_seconds,
        list_filter([
            CASE WHEN coalesce(manifest_id, '') = '' THEN 'no_manifest_id' END,
            CASE WHEN event_date IS NULL THEN 'no_day' END,
            CASE WHEN coalesce(length(client_raw), 0) < 3 THEN 'no_client' END,
            CASE WHEN coalesce(length(content_raw), 0) < 3 THEN 'no_content' END,
            CASE WHEN length(content_raw) >= 3 AND code IS NULL THEN 'unroutable' END,
            CASE WHEN coalesce(seconds_each, 0) <= 0 THEN 'bad_length' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM manifest_log
    LEFT JOIN routes ON code = substr(content_raw, 9, 2) AND length(content_raw) >= 10
)
SELECT * FROM checked WHERE len(reasons) > 0
