SELECT manifest_id, client_id, content_id FROM manifest_log
