WITH
-- The day and the time that each event_time text stands for.
readings AS (
    SELECT
        event_time,
        CASE WHEN day_text >= '0001' THEN try_cast(day_text AS DATE) END AS event_date,
        CASE WHEN time_text >= '0001'
            THEN try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS moment
    FROM (
        SELECT
            event_time,
            regexp_extract(event_time, '\d{4}-\d\d-\d\d') AS day_text,
            regexp_extract(event_time, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d') AS time_text
        FROM (
            SELECT event_time FROM manifests
            UNION SELECT event_time FROM segments
            UNION SELECT event_time FROM playback_history
        )
    )
),
-- Every calendar date that occurs anywhere in a manifest's event_time.
dates_named AS (
    SELECT DISTINCT event_time, try_cast(piece AS DATE) AS target_date
    FROM (
        SELECT event_time, substr(event_time, unnest(range(1, length(event_time))), 10) AS piece
        FROM manifests
    )
    WHERE regexp_full_match(piece, '\d{4}-\d\d-\d\d') AND target_date >= DATE '0001-01-01'
),
manifest_log AS (
    SELECT
        manifests.*, event_date, moment,
        substr(client_raw, 3) AS client_id,
        substr(content_raw, 3) AS content_id,
        CASE WHEN regexp_full_match(segment_seconds, ' *[+-]?[0-9]+ *')
            THEN try_cast(segment_seconds AS INTEGER)::BIGINT
        END AS seconds_each
    FROM manifests LEFT JOIN readings USING (event_time)
),
segment_log AS (
    SELECT segments.*, event_date, moment FROM segments LEFT JOIN readings USING (event_time)
),
history AS (
    SELECT playback_history.*, event_date, moment, epoch(moment)::HUGEINT AS start_second
    FROM playback_history LEFT JOIN readings USING (event_time)
),
-- Every manifest joined with each of its segments and catalog rows, then grouped.
playback_groups AS (
    SELECT
        m.event_time, country, mso, device, client_raw, content_raw, segment_seconds,
        client_id, m.content_id, seconds_each, c.* EXCLUDE (content_id),
        count(s.manifest_id) AS segment_count
    FROM manifest_log AS m
    LEFT JOIN segments AS s ON s.manifest_id = m.manifest_id
    LEFT JOIN content_catalog AS c ON c.content_id = m.content_id
    GROUP BY ALL
),
all_playbacks AS (
    SELECT
        * EXCLUDE (client_raw, content_raw, segment_seconds, seconds_each),
        segment_count * seconds_each AS watched_seconds
    FROM playback_groups
),
day_playbacks AS (
    SELECT * EXCLUDE (segment_count) FROM all_playbacks WHERE contains(event_time, '2024-03-01')
),
episode_plays AS (
    SELECT
        client_id, series_title, moment,
        try_cast(season AS INTEGER) AS season, try_cast(episode AS INTEGER) AS episode
    FROM history
    WHERE content_type = 'episode' AND series_title IS NOT NULL AND client_id <> ''
        AND regexp_full_match(season, '[0-9]{1,9}') AND regexp_full_match(episode, '[0-9]{1,9}')
)
