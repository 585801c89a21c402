SELECT DISTINCT content_id FROM manifest_log
