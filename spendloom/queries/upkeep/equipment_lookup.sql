WITH items (provider_type, source_id, resource_type, item) AS (
    SELECT 'AWS', source_id, unnest(['instance', 'operating_system']), unnest([resource, operating_system])
    FROM billed_lines
    WHERE product_code = 'AmazonEC2' AND product_family LIKE '%Compute Instance%' AND resource IS NOT NULL
    UNION SELECT 'Cluster', source_id, unnest(['gpu_vendor', 'gpu_model']), unnest([vendor, model]) FROM gpu_daily_usage
    UNION SELECT 'Cluster', source_id, 'storage_class', storageclass FROM storage_usage
)
SELECT provider_type, resource_type, item, count(*) AS source_count FROM items WHERE item <> '' GROUP BY ALL
