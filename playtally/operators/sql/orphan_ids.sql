SELECT manifest_id FROM manifests WHERE manifest_id IS NOT NULL
EXCEPT
SELECT manifest_id FROM segments
