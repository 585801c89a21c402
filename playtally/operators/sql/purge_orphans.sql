SELECT * FROM manifests AS m
WHERE contains(event_time, '2024-03-01') IS NOT TRUE OR manifest_id IS NULL
    OR EXISTS (FROM segments AS s WHERE s.manifest_id = m.manifest_id)
