SELECT *, (SELECT count(*) FROM segments AS s WHERE s.manifest_id = m.manifest_id) AS segment_count
FROM manifests AS m
