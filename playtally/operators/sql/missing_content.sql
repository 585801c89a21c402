SELECT DISTINCT content_id FROM manifest_log ANTI JOIN content_catalog USING (content_id)
