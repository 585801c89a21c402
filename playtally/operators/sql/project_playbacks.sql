SELECT * EXCLUDE (segment_count) FROM all_playbacks
