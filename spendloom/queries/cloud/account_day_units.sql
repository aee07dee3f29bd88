-- The organizational unit and alias of each AWS account on each of its days.
SELECT l.source_id, l.account_id, l.usage_date, o.org_unit_id, nullif(o.account_alias, '') AS account_alias
FROM (SELECT DISTINCT source_id, account_id, usage_date FROM billed_lines WHERE provider_type = 'AWS') l
JOIN org_units o ON o.source_id = l.source_id AND o.account_id = l.account_id
WHERE o.created_on <= l.usage_date AND (o.deleted_on IS NULL OR l.usage_date < o.deleted_on)
QUALIFY o.org_row_id = max(o.org_row_id) OVER (PARTITION BY l.source_id, l.account_id, l.usage_date)
