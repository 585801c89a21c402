SELECT * EXCLUDE (client_id, content_id, seconds_each) FROM playback_groups
