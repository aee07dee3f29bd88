WITH RECURSIVE current_rows AS (
    SELECT * REPLACE (nullif(account_id, '') AS account_id, nullif(parent_unit_id, '') AS parent_unit_id)
    FROM org_units
    WHERE created_on <= '2024-03-14' AND (deleted_on IS NULL OR deleted_on > '2024-03-14')
), units AS (
    SELECT * FROM current_rows WHERE account_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY source_id, org_unit_id ORDER BY created_on DESC, org_row_id DESC) = 1
), placed AS (
    SELECT * FROM current_rows WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id, account_id ORDER BY created_on DESC, org_row_id DESC) = 1
), tree AS (
    SELECT source_id, org_unit_id, org_unit_name, org_unit_id AS unit_path, 0 AS unit_level
    FROM units WHERE parent_unit_id IS NULL
    UNION ALL
    SELECT u.source_id, u.org_unit_id, u.org_unit_name, t.unit_path || '&' || u.org_unit_id, t.unit_level + 1
    FROM tree t JOIN units u ON u.source_id = t.source_id AND u.parent_unit_id = t.org_unit_id
)
SELECT t.* REPLACE (nullif(t.org_unit_name, '') AS org_unit_name),
    coalesce((SELECT list_sort(list(u.org_unit_id)) FROM units u
        WHERE u.source_id = t.source_id AND u.parent_unit_id = t.org_unit_id), []) AS sub_units,
    coalesce((SELECT list_sort(list(coalesce(nullif(p.account_alias, ''), p.account_id))) FROM placed p
        WHERE p.source_id = t.source_id AND p.org_unit_id = t.org_unit_id), []) AS accounts
FROM tree t
