SELECT * FROM manifests AS m
WHERE contains(event_time, '2024-03-01') AND manifest_id IS NOT NULL
    AND NOT EXISTS (FROM segments AS s WHERE s.manifest_id = m.manifest_id)
