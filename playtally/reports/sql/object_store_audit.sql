WITH split AS (
    SELECT
        bucket, object_key, octet_length(body) AS size_bytes,
        string_split(object_key, '/') AS parts,
        array_to_string(parts[:len(parts) - 2], '/') AS found_folder,
        CASE WHEN found_folder <> '' AND parts[-2] <> '' AND parts[-1] = parts[-2] || '.xml'
            THEN parts[-2]
        END AS content_id
    FROM xml_objects
)
SELECT
    split.bucket, object_key, content_id, size_bytes,
    CASE
        WHEN content_id IS NULL THEN 'not_document'
        WHEN code IS NULL THEN 'unroutable'
        WHEN routes.bucket <> split.bucket OR folder <> found_folder THEN 'misplaced'
        WHEN content_id IN (SELECT content_id FROM content_catalog) THEN 'listed'
        WHEN content_id IN (SELECT content_id FROM manifest_log) THEN 'wanted'
        ELSE 'unused'
    END AS status
FROM split LEFT JOIN routes ON code = substr(content_id, 7, 2) AND length(content_id) >= 8
