WITH leavers AS (
    SELECT client_id FROM manifest_log WHERE mso = 'qentacable' AND client_id <> ''
    UNION SELECT client_id FROM history WHERE mso = 'qentacable' AND client_id <> ''
),
requests AS (
    SELECT event_date, manifest_id, coalesce(client_id IN (FROM leavers), false) AS erased
    FROM manifest_log
),
own_ids AS (
    SELECT manifest_id FROM requests WHERE erased
    EXCEPT SELECT manifest_id FROM requests WHERE NOT erased
),
marked AS (
    SELECT 'manifests' AS table_name, event_date, manifest_id AS id, erased FROM requests
    UNION ALL
    SELECT 'segments', event_date, manifest_id, coalesce(manifest_id IN (FROM own_ids), false)
    FROM segment_log
    UNION ALL
    SELECT 'playback_history', event_date, client_id, coalesce(client_id IN (FROM leavers), false)
    FROM history
)
SELECT
    table_name, event_date, count(*) FILTER (erased) AS rows_erased,
    count(*) FILTER (NOT erased OR table_name = 'playback_history') AS rows_left,
    count(DISTINCT id) FILTER (NOT erased) AS ids_left
FROM marked
GROUP BY ALL
