SELECT manifest_id, segment_seconds, segment_count, segment_count * seconds_each AS watched_seconds
FROM manifest_log AS m,
    LATERAL (SELECT count(*) AS segment_count FROM segments WHERE manifest_id = m.manifest_id)
