"""Explicit schemas for the input tables. Readers never use schema inference."""

from __future__ import annotations


def _columns_of_type(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


def _build_line_schema(
    timestamp_cols: str, string_cols: str, double_cols: str = ""
) -> dict[str, str]:
    columns = {
        **_columns_of_type("timestamp", timestamp_cols),
        **_columns_of_type("string", string_cols),
        **_columns_of_type("double", double_cols),
    }
    return {"source_id": "bigint", **columns, "landed_at": "timestamp"}


# Billing and usage tables. The second column of each is the event timestamp.
LINE_TABLE_SCHEMAS = {
    "aws_line_items": _build_line_schema(
        "lineitem_usagestartdate lineitem_usageenddate",
        """bill_billingentity bill_payeraccountid lineitem_usageaccountid lineitem_legalentity
        lineitem_lineitemdescription lineitem_lineitemtype lineitem_productcode lineitem_usagetype
        lineitem_operation lineitem_availabilityzone lineitem_resourceid lineitem_currencycode
        product_productname product_productfamily product_instancetype product_region
        product_operatingsystem product_vcpu product_memory pricing_unit resourcetags costcategory""",
        """lineitem_usageamount lineitem_unblendedrate lineitem_unblendedcost lineitem_blendedcost
        savingsplan_savingsplaneffectivecost""",
    ),
    "azure_line_items": _build_line_schema(
        "usage_time",
        """subscriptionid subscriptionguid subscriptionname resourcegroup resourcelocation resourceid
        servicename metercategory metersubcategory metername unitofmeasure billingcurrencycode
        billingcurrency publishertype publishername tags additionalinfo""",
        "quantity costinbillingcurrency",
    ),
    "gcp_line_items": _build_line_schema(
        "usage_start_time",
        """invoice_month billing_account_id project_id project_name service_id service_description sku_id
        sku_description location_region resource_name resource_global_name cost_type currency
        usage_pricing_unit labels system_labels credits""",
        "usage_amount usage_amount_in_pricing_units cost",
    ),
    "pod_usage": _build_line_schema(
        "interval_start",
        "namespace pod node resource_id node_role pod_labels",
        """pod_usage_cpu_core_seconds pod_request_cpu_core_seconds pod_limit_cpu_core_seconds
        pod_usage_memory_byte_seconds pod_request_memory_byte_seconds pod_limit_memory_byte_seconds
        node_capacity_cpu_cores node_capacity_cpu_core_seconds node_capacity_memory_bytes
        node_capacity_memory_byte_seconds""",
    ),
    "storage_usage": _build_line_schema(
        "interval_start",
        """namespace pod persistentvolumeclaim persistentvolume storageclass csi_volume_handle
        persistentvolume_labels persistentvolumeclaim_labels""",
        """persistentvolumeclaim_capacity_bytes persistentvolumeclaim_capacity_byte_seconds
        volume_request_storage_byte_seconds persistentvolumeclaim_usage_byte_seconds""",
    ),
    "cluster_labels": _build_line_schema("interval_start", "kind entity labels"),
    "vm_usage": _build_line_schema(
        "interval_start",
        "namespace vm_name node resource_id vm_instance_type vm_os vm_persistentvolumeclaim_name vm_labels",
        "vm_uptime_total_seconds vm_cpu_request_cores vm_cpu_usage_total_seconds vm_memory_request_bytes",
    ),
    "gpu_usage": _build_line_schema(
        "interval_start",
        "namespace pod node gpu_uuid gpu_vendor_name gpu_model_name mig_instance_id mig_profile mig_strategy",
        "gpu_memory_capacity_mib gpu_pod_uptime",
    ),
}

TIME_COLUMNS = {name: list(columns)[1] for name, columns in LINE_TABLE_SCHEMAS.items()}
CLUSTER_TABLES = (
    "pod_usage",
    "storage_usage",
    "cluster_labels",
    "vm_usage",
    "gpu_usage",
)

_RATE_FIELDS = "metric:string,cost_type:string,tag_key:string,tag_value:string,is_default:boolean,rate:double"
_PRICE_LIST_FIELDS = f"list_name:string,priority:int,valid_from:date,valid_to:date,rates:array<struct<{_RATE_FIELDS}>>"

TABLE_SCHEMAS = {
    **LINE_TABLE_SCHEMAS,
    "report_files": {
        "file_id": "bigint",
        "source_id": "bigint",
        "provider_type": "string",
        "manifest_id": "bigint",
        "manifest_created_at": "timestamp",
        "billing_month": "date",
        "report_day": "date",
        "report_hours": "int",
        "file_name": "string",
        "content": "string",
        "landed_at": "timestamp",
    },
    "cost_sources": {
        "source_id": "bigint",
        **_columns_of_type("string", "provider_type source_name cluster_id"),
        "pending_delete": "boolean",
        "currency": "string",
        **_columns_of_type("double", "exchange_rate markup_percent"),
        "distribution": "string",
        "price_lists": f"array<struct<{_PRICE_LIST_FIELDS}>>",
    },
    "tag_keys": {
        "tag_key_id": "bigint",
        **_columns_of_type("string", "provider_type tag_key"),
        "enabled": "boolean",
        "parent_key": "string",
        "changed_at": "timestamp",
    },
    "org_units": {
        **_columns_of_type("bigint", "org_row_id source_id"),
        **_columns_of_type(
            "string",
            "org_unit_id org_unit_name parent_unit_id account_id account_alias",
        ),
        **_columns_of_type("date", "created_on deleted_on"),
    },
    "rate_names": {
        **_columns_of_type("bigint", "rate_name_id source_id"),
        **_columns_of_type("string", "list_name metric cost_type tag_key"),
        "entry_no": "int",
        "custom_name": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLE_SCHEMAS[table].items()
    )
