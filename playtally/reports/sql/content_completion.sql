WITH plays AS (
    SELECT
        content_id, least(watched_seconds / duration_seconds, 1) AS share,
        10 * watched_seconds::HUGEINT // duration_seconds AS tenths
    FROM playback_history
    WHERE content_id IS NOT NULL AND duration_seconds > 0 AND watched_seconds >= 0
),
contents AS (
    SELECT
        content_id, count(*) AS plays, avg(share) AS mean_share, median(share) AS median_share,
        list(tenths) AS all_tenths
    FROM plays
    GROUP BY content_id
),
curves AS (
    SELECT
        * EXCLUDE (all_tenths),
        list_transform(range(1, 11), lambda k: len(list_filter(all_tenths, lambda t: t >= k)))
            AS reached
    FROM contents
)
SELECT *, reached[9] / plays AS completion_rate FROM curves
