SELECT * FROM day_playbacks
