WITH texts AS (SELECT json, string_agg(key || ':' || value, '|' ORDER BY key) AS label_text FROM json_entries
    GROUP BY json)
SELECT source_id, label_text, sha256(label_text) AS label_hash, count(*) AS row_count
FROM pod_usage JOIN texts ON json = pod_labels
GROUP BY ALL
