WITH requested AS (SELECT manifest_id, count(*) AS n FROM manifests GROUP BY ALL),
played AS (
    SELECT
        manifest_id, count(*) AS n, count(DISTINCT [event_time]) AS texts,
        min(event_date) AS first_segment_day, max(event_date) AS last_segment_day
    FROM segment_log
    GROUP BY ALL
)
SELECT
    manifest_id,
    CASE WHEN played.n IS NULL THEN 'orphan' WHEN requested.n IS NULL THEN 'stray' ELSE 'matched'
    END AS status,
    coalesce(requested.n, 0) AS manifest_rows, coalesce(played.n, 0) AS segment_rows,
    coalesce(texts, 0) AS distinct_segments, first_segment_day, last_segment_day
FROM requested FULL JOIN played USING (manifest_id)
WHERE manifest_id IS NOT NULL
