SELECT source_id, account_id, resource AS resource_id, usage_time AS start_time, end_time, vcpu,
    CASE tag['com_vendor_os_variant'] WHEN 'workstation' THEN 'Workstation' WHEN 'hpc' THEN 'Compute Node'
        WHEN 'sap' THEN 'SAP' ELSE 'Server' END AS os_role,
    CASE tag['com_vendor_os_usage'] WHEN 'development/test' THEN 'Development/Test'
        WHEN 'disaster recovery' THEN 'Disaster Recovery' ELSE 'Production' END AS usage_kind,
    CASE tag['com_vendor_os_sla'] WHEN 'standard' THEN 'Standard' WHEN 'self-support' THEN 'Self-Support'
        ELSE 'Premium' END AS sla,
    coalesce(tag['com_vendor_os_conversion'] = 'true', false) AS converted,
    CASE WHEN os_role = 'Compute Node' THEN if(tag['com_vendor_os'] = '7', '76', '479')
        ELSE if(os_role = 'SAP', if(tag['com_vendor_os'] = '7', '146-', '241-'), '')
            || if(tag['com_vendor_os'] = '7', '69', '479') || if(tag['com_vendor_os_addon'] = 'els', '-204', '')
        END AS product_ids
FROM tagged_instance_hours
