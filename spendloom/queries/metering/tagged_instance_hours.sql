-- The EC2 usage lines that carry the metering tag, with their tags in lower case.
SELECT l.*, entry AS tag
FROM billed_lines l JOIN folded_objects ON json = tags_json
WHERE product_code = 'AmazonEC2' AND line_type IN ('Usage', 'SavingsPlanCoveredUsage', 'DiscountedUsage')
    AND vcpu IS NOT NULL AND entry['com_vendor_os'] IS NOT NULL
