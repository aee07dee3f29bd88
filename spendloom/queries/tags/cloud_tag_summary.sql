SELECT provider_type, source_id, usage_month, account_id, kind, tag_key,
    list_sort(list(DISTINCT tag_value)) AS tag_values
FROM billed_lines JOIN line_entries USING (line_id)
GROUP BY ALL
