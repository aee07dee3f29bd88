WITH placed AS (
    SELECT source_id, usage_month, account_id, cost, string_split(coalesce(unit_path, 'No-org-unit'), '&') AS path
    FROM billed_lines
    LEFT JOIN account_day_units USING (source_id, account_id, usage_date)
    LEFT JOIN org_unit_tree USING (source_id, org_unit_id)
    WHERE provider_type = 'AWS'
)
SELECT source_id, usage_month, org_unit_id, coalesce(sum(cost) FILTER (org_unit_id = path[-1]), 0) AS own_cost,
    sum(cost) AS subtree_cost, count(DISTINCT account_id) AS account_count
FROM (SELECT *, unnest(path) AS org_unit_id FROM placed)
GROUP BY ALL
