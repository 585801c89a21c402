SELECT
    target_date + 1 AS run_date, target_date, target_date - 2 AS purge_date,
    count(*) AS manifests_found
FROM manifests JOIN dates_named USING (event_time)
GROUP BY target_date
