-- Every cloud line beside each of its shares.
WITH shares AS (
    SELECT *, 'node' AS match_type FROM node_line_shares
    UNION ALL BY NAME SELECT *, 'volume' AS match_type FROM volume_line_shares
    UNION ALL BY NAME SELECT *, 'tag' AS match_type FROM tag_line_shares
    UNION ALL BY NAME
    SELECT line_id, cluster_source_id, target AS node, 'Network unattributed' AS namespace, 1 / targets AS fraction,
        'network' AS match_type
    FROM matched_lines WHERE kind = 'node' AND direction IS NOT NULL
)
SELECT * RENAME (source_id AS cloud_source_id) FROM billed_lines JOIN shares USING (line_id)
