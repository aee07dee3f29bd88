-- The pod and storage summary rows of each cloud source's clusters, with everything that a tag can match.
WITH summaries AS (
    SELECT *, 'Pod' AS data_source FROM labelled_pod_days
    UNION ALL BY NAME SELECT *, 'Storage' AS data_source FROM labelled_volume_days
), offers AS (
    SELECT source_id, usage_date, usage_month, namespace, data_source, 'label' AS match_kind,
        lower(unnest(label_list).key) AS offered_key, lower(unnest(label_list).value) AS offered_value
    FROM summaries
    UNION
    SELECT source_id, usage_date, usage_month, namespace, data_source, 'special',
        unnest(['cluster_project', 'cluster_node', 'cluster_name', 'cluster_name']),
        unnest([namespace, node, nullif(source_name, ''), nullif(cluster_id, '')])
    FROM summaries LEFT JOIN cost_sources USING (source_id)
)
SELECT m.provider_type, m.cloud_source_id, m.cluster_source_id, o.* EXCLUDE (source_id)
FROM offers o JOIN cluster_infrastructure_map m ON m.cluster_source_id = o.source_id
