WITH lines AS (
    SELECT *, (lineitem_usagestartdate AT TIME ZONE 'UTC')::DATE AS usage_date,
        regexp_matches(lineitem_lineitemdescription, 'Quillfern|QFOS') AS licensed,
        CASE WHEN regexp_full_match(product_vcpu, '\d+') THEN try_cast(product_vcpu AS INTEGER) END AS vcpus
    FROM aws_line_items
)
SELECT source_id, usage_date, nullif(lineitem_usageaccountid, '') AS account_id,
    nullif(lineitem_resourceid, '') AS resource_id, nullif(lineitem_lineitemtype, '') AS line_type,
    count(*) AS line_count, coalesce(sum(lineitem_usageamount), 0) AS usage_amount,
    coalesce(sum(CASE WHEN licensed AND vcpus IS NOT NULL
        THEN lineitem_usageamount * vcpus * CASE WHEN vcpus <= 8 THEN 0.0144 WHEN vcpus <= 127 THEN 0.0108
            ELSE 0.0096 END
        ELSE lineitem_unblendedcost END), 0) AS vendor_cost,
    CASE WHEN last_day(usage_date) + 15 <= '2024-03-14' THEN last_day(usage_date) + 15 END AS finalized_on
FROM lines
WHERE (bill_billingentity = 'AWS Marketplace' AND contains(lineitem_legalentity, 'Quillfern'))
    OR (regexp_matches(lineitem_legalentity, 'Amazon Web Services|AWS')
        AND (contains(product_productname, 'Quillfern') OR (licensed AND lineitem_lineitemtype <> 'RIFee')))
GROUP BY ALL
