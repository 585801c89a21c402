WITH versions AS (SELECT *, count(*) AS copies FROM content_catalog GROUP BY ALL)
SELECT
    m.*, substr(content_raw, 3) AS content_id, v.* EXCLUDE (content_id, copies),
    coalesce(copies, 1) AS copies
FROM manifests AS m LEFT JOIN versions AS v ON v.content_id = substr(content_raw, 3)
