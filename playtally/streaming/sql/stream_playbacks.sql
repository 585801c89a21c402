SELECT * EXCLUDE (segment_count) FROM all_playbacks WHERE segment_count > 0
