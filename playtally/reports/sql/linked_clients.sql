WITH RECURSIVE uses AS (
    SELECT DISTINCT manifest_id, client_id
    FROM manifest_log
    WHERE manifest_id <> '' AND client_id <> ''
),
reached AS (
    SELECT DISTINCT client_id, client_id AS other FROM uses
    UNION
    SELECT reached.client_id, b.client_id
    FROM reached JOIN uses AS a ON a.client_id = other JOIN uses AS b USING (manifest_id)
)
SELECT client_id, min(other) AS ring_id, count(*) AS ring_size
FROM reached
GROUP BY client_id
HAVING count(*) > 1
