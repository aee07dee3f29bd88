-- The JSON entries that cluster summaries keep.
SELECT * FROM json_entries
WHERE key = 'vm_kubevirt_io_name' OR key IN (SELECT tag_key FROM tag_keys WHERE enabled AND provider_type = 'Cluster')
