-- The entries of every JSON object in the line tables. A repeated key has its last value; null is absent.
WITH texts AS (
    SELECT unnest([resourcetags, costcategory]) AS json FROM aws_line_items
    UNION SELECT unnest([tags, additionalinfo]) FROM azure_line_items
    UNION SELECT unnest([labels, system_labels, credits]) FROM gcp_line_items
    UNION SELECT pod_labels FROM pod_usage
    UNION SELECT unnest([persistentvolume_labels, persistentvolumeclaim_labels]) FROM storage_usage
    UNION SELECT labels FROM cluster_labels
), objects AS MATERIALIZED (
    SELECT json FROM texts WHERE CASE WHEN json_valid(json) THEN json_type(json) = 'OBJECT' END
), written AS (
    SELECT json, unnest(json_keys(json)) AS key, unnest(json_extract_string(json, '$.*')) AS value,
        generate_subscripts(json_keys(json), 1) AS place
    FROM objects
)
SELECT json, key, value FROM written
QUALIFY place = max(place) OVER (PARTITION BY json, key) AND value IS NOT NULL
