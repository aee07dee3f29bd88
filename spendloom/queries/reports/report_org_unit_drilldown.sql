WITH placed AS (
    SELECT source_id, usage_date, account_id, account_alias, org_unit_id, string_split(unit_path, '&') AS path,
        cost / per_dollar AS raw_cost, cost * markup / per_dollar AS markup_cost
    FROM billed_lines
    JOIN account_day_units USING (source_id, account_id, usage_date)
    JOIN org_unit_tree USING (source_id, org_unit_id)
    WHERE provider_type = 'AWS'
), entries AS (
    SELECT source_id, org_unit_id, usage_date, 'account' AS entity_type, account_id AS entity_id,
        coalesce(account_alias, account_id) AS entity_name, raw_cost, markup_cost
    FROM placed
    UNION ALL
    SELECT p.source_id, string_split(u.unit_path, '&')[-2], usage_date, 'organizational_unit', u.org_unit_id,
        u.org_unit_name, raw_cost, markup_cost
    FROM placed p JOIN org_unit_tree u ON u.source_id = p.source_id AND list_contains(path, u.org_unit_id)
    WHERE u.unit_level > 0
)
SELECT * EXCLUDE (raw_cost, markup_cost), sum(raw_cost) AS raw_cost, sum(markup_cost) AS markup_cost,
    sum(raw_cost + markup_cost) AS total_cost
FROM entries
GROUP BY ALL
