SELECT m.manifest_id, m.moment AS requested_at, country, mso, device
FROM manifest_log AS m
ASOF LEFT JOIN segment_log AS s ON s.manifest_id = m.manifest_id AND m.moment <= s.moment
WHERE m.manifest_id IS NOT NULL AND m.moment IS NOT NULL
    AND (s.moment IS NULL OR s.moment > m.moment + INTERVAL 60 SECOND)
