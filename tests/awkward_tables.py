"""Random input tables with low-cardinality values, so that otherwise rare collisions and edge cases are frequent.

All data is synthetic, including the malformed JSON, the adversarial names and the corrupt files.
Nodes are shared between clusters, names are substrings of one another, capacities are 0, tag parents form chains,
organization hierarchies have cycles, and any column that allows null or empty values sometimes contains them.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta

from spendloom.operators.pricing import NODE_METRICS, USAGE_METRICS
from spendloom.operators.report_records import CLUSTER_REPORT_COLUMNS
from spendloom.operators.virtual_machines import VM_METRICS
from tests import rows
from tests.rows import (
    AWS,
    AZURE,
    CLUSTER,
    GCP,
    GIB,
    OTHER_CLUSTER,
    utc_timestamp,
    utc_date,
)

OTHER_AWS, UNREGISTERED_CLUSTER = 4, 12

_DAYS = ("01-31", "02-01", "03-01")
_NODES = ("node-1", "node-12", "Node-2")
_NAMESPACES = (
    "shop",
    "Shop",
    "platform",
    "platform-apiserver",
    "kube-dns",
    "platformer",
    "a-billing-b",
    "log-a",
)
_TAGS = {
    "app": ("shop", "SHOP", "sho", "", "café \U0001f600", "Ａ"),
    "App": ("shop", "other"),
    "env": ("prod", "Prod", " prod", "dev", None),
    "stage": ("pre-prod", "prod"),
    "environment": ("production", "", "dev"),
    "owner_team": ("Retail", "core"),
    "it's ${odd}\\": ("yes",),
    "disabled": ("shop",),
    "unregistered": ("x",),
    "": ("no key",),
}
_CLOUD_TAGS = {
    **_TAGS,
    "cluster_project": _NAMESPACES[:3],
    "cluster_node": _NODES,
    "cluster_name": (f"source-{CLUSTER}", "other-id", ""),
    "Name": ("first", "second", ""),
}
_METERING_TAGS = {
    "COM_vendor_os": ("8",),
    "com_vendor_os_variant": ("SAP", "hpc", "workstation", "other"),
    "com_vendor_os_usage": ("Development/Test", "disaster recovery"),
    "com_vendor_os_sla": ("standard", "Self-Support"),
    "com_vendor_os_addon": ("ELS",),
    "com_vendor_os_conversion": ("True", "no"),
}
_GPU_MODELS = ("NVIDIA-A100-80GB", "nvidia a30", "Tesla  T4", "RTX_PRO_5000")
_NODE_LABELS = {
    "node_role_kubernetes_io": ("infra", *["worker"] * 20),
    "kubernetes_io_arch": ("AMD64", "arm64", ""),
    "nvidia_com_gpu_present": ("True", "True", "true"),
    "nvidia_com_gpu_count": ("1", "2", "4", "many"),
    "nvidia_com_gpu_product": _GPU_MODELS,
    "nvidia_com_mig_strategy": (" Single ", "mixed"),
}
_PODS = ("web", "db", "x' OR 1=1 --", 'a\0b, "c"\\', " <script>\r\n ", "p" * 254)


class _RandomDataGenerator(random.Random):
    def maybe(self, *values: object) -> object:
        """Return a random choice from `values`, or occasionally null or an empty string."""
        if self.random() < 0.12:
            return self.choice([None, ""]) if isinstance(values[0], str) else None
        return self.choice(values)

    def number(self, high: float, low: float = 0.0) -> float | None:
        return self.maybe(*(self.uniform(low, high) for _ in range(7)), 0.0)

    def time(self) -> str:
        return f"{self.choice(_DAYS)} {self.choice(['00', '07', '23'])}:00"

    def labels(
        self, values_by_key: dict[str, tuple], most: int = 4, **fixed_labels: object
    ) -> str | None:
        if self.random() < 0.1:
            return self.choice(
                [
                    None,
                    "",
                    "n/a",
                    '{"app": "sh',
                    '["app"]',
                    "{'app': 'shop'}",
                    '{"app": "shop"} x',
                ]
            )
        keys = self.choices(list(values_by_key), k=self.randint(0, most))
        pairs = [
            *((key, self.choice(values_by_key[key])) for key in keys),
            *fixed_labels.items(),
        ]
        ensure_ascii = self.random() < 0.5
        separator = self.choice([":", ": "])
        entries = (
            json.dumps(key) + separator + json.dumps(value, ensure_ascii=ensure_ascii)
            for key, value in pairs
        )
        return "{" + ",".join(entries) + "}"

    def landed(self, row: dict) -> dict:
        return {
            **row,
            "landed_at": row["landed_at"]
            + timedelta(days=self.choice([0, 0, 1, 2, 40])),
        }


def _random_aws_line(dice: _RandomDataGenerator) -> dict:
    metering_tags = dice.labels(_METERING_TAGS, com_vendor_os=dice.choice("79"))
    return rows.aws_line(
        dice.time(),
        dice.number(3, -0.3),
        source_id=dice.choice([AWS, AWS, OTHER_AWS]),
        bill_billingentity=dice.maybe("AWS", "AWS", "AWS Marketplace"),
        lineitem_usageaccountid=f"{dice.randrange(9):03}",
        lineitem_legalentity=dice.maybe("Amazon Web Services", "Quillfern Ltd", "aws"),
        lineitem_lineitemdescription=dice.maybe("QFOS hour", "Linux hour", "quillfern"),
        lineitem_lineitemtype=dice.choice(
            [
                "Usage",
                "Usage",
                "SavingsPlanCoveredUsage",
                "SavingsPlanNegation",
                "RIFee",
            ]
        ),
        lineitem_productcode=dice.maybe(
            *["AmazonEC2"] * 6, "AmazonS3", "AmazonRDS", "AmazonVPC", "amazons3"
        ),
        lineitem_usagetype=dice.maybe(
            "Box", "Box", "Box", "Data-In-Bytes", "Data-Out-Bytes"
        ),
        lineitem_availabilityzone=dice.maybe("a", "b"),
        lineitem_resourceid=dice.maybe(
            "i-1", "arn:instance/i-12", "i-2/vol-1", "vol-12", "I-1", "bucket", "queue"
        ),
        lineitem_currencycode=dice.maybe("USD", "EUR", "XXX"),
        product_productname=dice.maybe("Compute", "Quillfern Suite"),
        product_productfamily=dice.maybe(
            "Compute Instance",
            "Compute Instance (metal)",
            "Storage",
            "Storage Snapshot",
        ),
        product_instancetype=dice.maybe("small", "large"),
        product_region=dice.maybe("north-1", "SOUTH-1", "west-1"),
        product_operatingsystem=dice.maybe("Linux", "QFOS"),
        product_vcpu=dice.maybe("8", "16", "128", "n/a"),
        pricing_unit=dice.maybe("Hrs", "GB-Mo"),
        resourcetags=dice.choice(
            [metering_tags, dice.labels(_CLOUD_TAGS), dice.labels(_CLOUD_TAGS)]
        ),
        costcategory=dice.labels(
            {"business_unit": ("sales", "", None), "Budget": ("run",)}
        ),
        lineitem_usageamount=dice.number(5),
        lineitem_unblendedrate=dice.number(90),
        lineitem_blendedcost=dice.number(3),
        savingsplan_savingsplaneffectivecost=dice.number(2),
    )


def _random_azure_line(dice: _RandomDataGenerator) -> dict:
    resource_names = (
        "node-1",
        "NODE-2_OSDisk",
        "node-12_osdisk",
        "disk-pv-1",
        "VOL-1",
        "database",
    )
    additional_info = {
        "ServiceType": ("b2", ""),
        "DataTransferDirection": ("DataTrIn", "DataTrOut"),
        "VMName": ("Vm_0",),
    }
    metering_tags = dice.labels(_METERING_TAGS, com_vendor_os="9")
    return rows.azure_line(
        dice.choice(_DAYS),
        dice.number(9, -1),
        subscriptionid=dice.maybe("sub-a", ""),
        subscriptionguid=dice.maybe("sub-a", "sub-b"),
        subscriptionname=dice.maybe("Main"),
        resourcegroup=dice.maybe("group"),
        resourcelocation=dice.maybe("north", "West"),
        resourceid=dice.maybe(
            "node-1",
            *(
                f"/subscriptions/s/resourceGroups/g/providers/p/kind/{name}"
                for name in resource_names
            ),
        ),
        servicename=dice.maybe("Storage", "SQL Database", "VPN", "Cosmos DB", ""),
        metercategory=dice.maybe("Virtual Machines", "Virtual Machines", "Storage"),
        metersubcategory=dice.maybe("Quillfern Linux", "General"),
        metername=dice.maybe("P1 Disk", "P10 Disk", "P4", "Hours", "Hours"),
        unitofmeasure=dice.maybe(
            "100 Hours",
            "1 Hour",
            "2.5 GB/Month",
            "10 GB",
            "1 GB Day",
            "10K",
            "10",
            "x y",
        ),
        billingcurrencycode=dice.maybe("USD", ""),
        billingcurrency=dice.maybe("EUR"),
        publishertype=dice.maybe("Azure", "Marketplace"),
        publishername=dice.maybe("Microsoft", "Quillfern Ltd", "Other"),
        tags=dice.choice(
            [metering_tags, dice.labels(_CLOUD_TAGS), dice.labels(_CLOUD_TAGS)]
        ),
        additionalinfo=dice.labels(
            additional_info, 2, VCPUs=dice.choice([2, 16, "many", None])
        ),
        quantity=dice.number(4, -1),
    )


def _random_gcp_line(dice: _RandomDataGenerator) -> dict:
    skus = (
        "Instance Core running",
        "SSD PD Capacity",
        "Snapshot",
        "Data Transfer In",
        "Data Transfer Out",
        "Quillfern",
    )
    return rows.gcp_line(
        dice.time(),
        dice.number(3, -0.3),
        invoice_month=dice.choice(
            ["202401", "202402", "202402", "202403", "202413", "soon"]
        ),
        project_id=dice.maybe("alpha", "Alpha", "beta"),
        project_name=dice.maybe("One", "Two"),
        service_id=dice.maybe("S1"),
        service_description=dice.maybe(
            "Compute Engine", "Cloud Storage", "Cloud SQL", "Networking", "filestore"
        ),
        sku_id=dice.maybe("K1", "K2"),
        sku_description=dice.maybe(*skus),
        location_region=dice.maybe("north"),
        resource_name=dice.maybe(
            "instances/node-12", "node-1", "node-2", "disks/vol-1", "database", "topic"
        ),
        cost_type=dice.maybe("regular", "tax"),
        currency=dice.maybe("USD", "EUR"),
        usage_pricing_unit=dice.maybe("hour", "gibibyte month"),
        labels=dice.labels(_CLOUD_TAGS),
        system_labels=dice.labels({"machine_spec": ("n2", "")}),
        credits=dice.labels(
            {"amount": (-0.25, -1e-3, None), "name": ("Sustained use",)}
        ),
        usage_amount=dice.maybe(0.0, 8 * GIB * 3600, 64 * GIB * 3600),
        usage_amount_in_pricing_units=dice.number(5),
    )


def _random_usage_record(dice: _RandomDataGenerator, **columns: object) -> dict:
    source_id = dice.choice(
        [CLUSTER, CLUSTER, OTHER_CLUSTER, OTHER_CLUSTER, UNREGISTERED_CLUSTER]
    )
    return rows.usage_record(dice.time(), source_id=source_id, **columns)


def _random_pod_hour(dice: _RandomDataGenerator) -> dict:
    node = dice.maybe(*_NODES, "node-0")
    cores = 0.0 if node == "node-0" else dice.maybe(4.0, 8.0)
    pod_metrics = {
        f"pod_{metric}_{unit}_seconds": dice.number(max_value)
        for metric in ("usage", "request", "limit")
        for unit, max_value in (("cpu_core", 9000), ("memory_byte", 20000 * GIB))
    }
    return _random_usage_record(
        dice,
        namespace=dice.choice([*_NAMESPACES, "shop", "shop", ""]),
        pod=dice.choice([*_PODS, "web", "db"]),
        node=node,
        resource_id=dice.maybe(
            {"node-1": "i-1", "node-12": "12", "node-0": "i-1"}.get(node, "i-2")
        ),
        node_role=dice.maybe("worker", "infra") if node == "Node-2" else None,
        pod_labels=dice.labels(
            _TAGS, vm_kubevirt_io_name=dice.choice(["vm-1", "vm-2", "", None, None])
        ),
        node_capacity_cpu_cores=dice.maybe(cores),
        node_capacity_cpu_core_seconds=cores and cores * 3600,
        node_capacity_memory_bytes=cores and cores * 4 * GIB,
        node_capacity_memory_byte_seconds=cores and cores * 4 * GIB * 3600,
        **pod_metrics,
    )


def _random_volume_hour(dice: _RandomDataGenerator) -> dict:
    volume = dice.choice(["pv-1", "pv-12", "pv-2", "pv-3"])
    capacity_bytes = 0.0 if volume == "pv-3" else dice.maybe(4 * GIB, 32 * GIB)
    return _random_usage_record(
        dice,
        namespace=dice.maybe(*_NAMESPACES[:3]),
        pod=dice.maybe("web", "db", "gone"),
        persistentvolumeclaim=(
            dice.maybe("data", "logs", "cache") if volume != "pv-2" else None
        ),
        persistentvolume=volume,
        storageclass=dice.maybe("fast", "slow"),
        csi_volume_handle=dice.maybe("vol-12" if volume == "pv-3" else "vol-1"),
        persistentvolume_labels=dice.labels(_TAGS, 2),
        persistentvolumeclaim_labels=dice.labels(_TAGS, 2),
        persistentvolumeclaim_capacity_bytes=capacity_bytes,
        persistentvolumeclaim_capacity_byte_seconds=capacity_bytes
        and capacity_bytes * 3600,
        volume_request_storage_byte_seconds=dice.number(90000 * GIB),
        persistentvolumeclaim_usage_byte_seconds=dice.number(90000 * GIB),
    )


def _random_label_hour(dice: _RandomDataGenerator) -> dict:
    if dice.random() < 0.5:
        return _random_usage_record(
            dice,
            kind="namespace",
            entity=dice.choice(_NAMESPACES),
            labels=dice.labels(_TAGS),
        )
    node_labels = {key: dice.choice(values) for key, values in _NODE_LABELS.items()}
    return _random_usage_record(
        dice,
        kind="node",
        entity=dice.choice([*_NODES, "idle"]),
        labels=dice.labels(_TAGS, 2, **node_labels),
    )


def _random_vm_hour(dice: _RandomDataGenerator) -> dict:
    return _random_usage_record(
        dice,
        namespace=dice.choice(_NAMESPACES[:3]),
        vm_name=dice.choice(["vm-1", "vm-2", "vm-3"]),
        node=dice.maybe(*_NODES),
        vm_os=dice.maybe("linux", "o" * 129, "a&b"),
        vm_persistentvolumeclaim_name=dice.maybe("data", "logs", "lost"),
        vm_uptime_total_seconds=dice.number(3600),
        vm_cpu_request_cores=dice.maybe(1.0, 2.0),
        vm_memory_request_bytes=dice.maybe(GIB, 3 * GIB),
    )


def _random_gpu_hour(dice: _RandomDataGenerator) -> dict:
    return _random_usage_record(
        dice,
        namespace=dice.choice(_NAMESPACES[:3]),
        pod="train",
        node=dice.choice(_NODES),
        gpu_uuid=dice.choice(["GPU-1", "GPU-2"]),
        gpu_vendor_name=dice.maybe("nvidia_com_gpu", "nvidia", "nvidia corp", "amd"),
        gpu_model_name=dice.maybe(*_GPU_MODELS, "--"),
        mig_instance_id=dice.maybe("MIG-1", "MIG-2"),
        mig_profile=dice.maybe("1g.10gb", " 2G.20GB ", "1g.10gb+me", ""),
        gpu_pod_uptime=dice.number(3600),
    )


def _random_price_lists(dice: _RandomDataGenerator) -> list[dict]:
    other_metrics = "cluster_cost_per_month cluster_cost_per_hour cluster_core_cost_per_hour pvc_cost_per_month project_per_month"
    metrics = [
        *USAGE_METRICS,
        *NODE_METRICS,
        *VM_METRICS,
        *other_metrics.split(),
        *["gpu_cost_per_month"] * 2,
    ]

    def random_rate() -> dict:
        metric = dice.maybe(*metrics)
        if metric == "gpu_cost_per_month":
            key = dice.maybe("nvidia", "nvidia", "nv")
            value = dice.maybe("NVIDIA A100 80GB", "Tesla T4")
        else:
            key = dice.maybe("app", "env", "")
            value = dice.maybe("shop", "prod")
        cost_type = dice.maybe("Infrastructure", "Supplementary")
        return rows.rate(
            metric,
            dice.number(9),
            cost_type=cost_type,
            tag_key=key,
            tag_value=value,
            is_default=dice.maybe(True, False),
        )

    list_overrides = [
        {"priority": None},
        {"priority": 0, "valid_to": None},
        {"priority": 0, "valid_from": utc_date("02-02"), "valid_to": utc_date("02-29")},
        {"priority": 2, "valid_from": utc_date("01-02")},
        {"priority": 1, "valid_from": utc_date("03-01"), "valid_to": utc_date("03-01")},
        {"priority": 2, "valid_from": utc_date("02-01")},
    ]
    return [
        rows.price_list(
            *(random_rate() for _ in range(160)), list_name=f"list-{index}", **overrides
        )
        for index, overrides in enumerate(list_overrides)
    ]


def _random_org_units(dice: _RandomDataGenerator) -> list[dict]:
    parents = {
        "root": None,
        "ou-1": "root",
        "ou-12": "root",
        "ou-2": "ou-1",
        "lost": "missing",
        "a": "b",
        "b": "a",
    }
    units = [
        rows.org_row(unit, parent_unit_id=parent) for unit, parent in parents.items()
    ]
    reparented_unit = rows.org_row(
        "ou-12", parent_unit_id="ou-2", created_on=utc_date("02-01")
    )
    accounts = [
        rows.org_row(
            dice.choice(list(parents)),
            account_id=f"{dice.randrange(8):03}",
            account_alias=dice.maybe("alpha", "Alpha", "beta"),
            created_on=dice.choice(
                [date(2023, 1, 1), utc_date("02-01"), utc_date("03-01")]
            ),
            deleted_on=dice.choice([None, None, utc_date("02-01"), utc_date("03-14")]),
        )
        for _ in range(25)
    ]
    return [*units, reparented_unit, *accounts]


def _random_report_file(dice: _RandomDataGenerator) -> dict:
    numbers = ("1.5", "-2", "3e-2", ".5", "7.", "n/a", "", "NaN", "1d")
    strings = ("plain", 'with, "quotes"', "two\r\nlines\n", "back\\", " ", "")
    provider = dice.choice(["AWS", "Azure", "GCP", "Cluster", "Cluster", "Cluster"])
    if provider == "AWS":
        string_columns = (
            "UsageAccountId LineItemType ProductCode ResourceId CurrencyCode".split()
        )
        columns = {
            "line_item_usage_start_date": (
                *["2024-02-01T23:00:00Z"] * 6,
                "2024-02-30T00:00:00Z",
                "2024-02-01",
            ),
            **{f"lineItem/{name}": strings for name in string_columns},
            **{
                f"lineItem/{name}": numbers
                for name in "UsageAmount UnblendedRate UnblendedCost BlendedCost".split()
            },
            **dict.fromkeys(
                [
                    "resourceTags/user:b",
                    "resourceTags/user:A b",
                    "resourceTags/aws:x",
                    "costCategory/c",
                ],
                strings,
            ),
        }
    elif provider == "Azure":
        string_columns = [
            "SubscriptionId",
            "meterCategory",
            "UnitOfMeasure",
            "ResourceGroupName",
            "BillingCurrency",
        ]
        columns = {
            "Date": (
                "2024-02-01",
                "02/03/2024",
                "02/29/2024",
                "2/3/2024",
                "13/02/2024",
            ),
            **dict.fromkeys(
                [*string_columns, dice.choice(["ResourceId", "InstanceName"])], strings
            ),
            **dict.fromkeys(["Quantity", "CostInBillingCurrency"], numbers),
            "Tags": (
                '"b": "1","a": ""',
                '{"a": "\\u00e9", "n": null}',
                '{"a": ',
                "words",
                "",
            ),
        }
    elif provider == "GCP":
        label_entries = [
            {"key": "b", "value": "1"},
            {"key": "a", "value": ""},
            {"key": "b", "value": "2"},
        ]
        columns = {
            "usage_start_time": (
                *["2024-01-31 23:00:00+00:00"] * 5,
                "2024-02-01 05:00:00",
                "",
            ),
            "invoice.month": ("202401", "202402"),
            **dict.fromkeys(
                "billing_account_id project.id service.id sku.id cost_type currency".split(),
                strings,
            ),
            **dict.fromkeys(["cost", "usage.amount_in_pricing_units"], numbers),
            "labels": (
                json.dumps(label_entries),
                json.dumps(label_entries)[:-1],
                json.dumps(label_entries[0]),
                "[]",
                "",
            ),
            "credits": (
                '[{"amount": -1}, {"amount": -2}]',
                "[{'id': None, 'amount': -0.5}]",
                "[{}]",
                "[{broken",
                "[]",
            ),
        }
    else:
        labels = ("label_a:1|label_b:|label_a:2", "x_label_y:1|a:b:c|bare", "")
        values_by_type = {"string": strings, "double": (*numbers * 6, "2e18")}
        columns = {
            name: (
                labels
                if name.endswith("labels")
                else values_by_type.get(
                    data_type, (*["2024-02-01 23:00:00 +0000 UTC"] * 6, "soon")
                )
            )
            for name, data_type in CLUSTER_REPORT_COLUMNS[
                dice.choice([*CLUSTER_REPORT_COLUMNS, "pod", "pod"])
            ].items()
        }

    header = dice.sample(list(columns), len(columns) - (dice.random() < 0.15))
    records = [
        [dice.choice(columns[name]) for name in header]
        for _ in range(dice.randrange(9))
    ]
    records += [
        dice.choice([record, record[1:], [*record, ""], []]) for record in records[:3]
    ]
    content = rows.csv_text(header, *records, line_end=dice.choice(["\n", "\r\n"]))
    manifest_id = dice.choice([1, 2, 3, 3])
    return rows.report_file(
        dice.maybe(*[content] * 8, content.rstrip("\r\n"), "upload failed, try again"),
        manifest_id,
        {1: "03-12", 2: "02-05", 3: "03-12"}[manifest_id],
        source_id={"AWS": AWS, "Azure": AZURE, "GCP": GCP, "Cluster": CLUSTER}[
            provider
        ],
        provider_type=provider,
        billing_month=dice.choice([utc_date("01-01"), utc_date("02-01")]),
        report_day=(
            dice.maybe(utc_date("01-31"), utc_date("02-01"))
            if provider == "Cluster"
            else None
        ),
        report_hours=dice.maybe(12, 24) if provider == "Cluster" else None,
    )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    dice = _RandomDataGenerator(seed)
    row_factories = {
        "aws_line_items": (_random_aws_line, 500),
        "azure_line_items": (_random_azure_line, 200),
        "gcp_line_items": (_random_gcp_line, 200),
        "pod_usage": (_random_pod_hour, 350),
        "storage_usage": (_random_volume_hour, 120),
        "cluster_labels": (_random_label_hour, 160),
        "vm_usage": (_random_vm_hour, 90),
        "gpu_usage": (_random_gpu_hour, 120),
        "report_files": (_random_report_file, 110),
    }
    parent_keys = {
        "App": "app",
        "env": "environment",
        "stage": "environment",
        "environment": "tier",
        "app": "",
    }
    registered_keys = [key for key in _CLOUD_TAGS if key not in ("unregistered", "")]
    return {
        **{
            table: [dice.landed(make_row(dice)) for _ in range(row_count)]
            for table, (make_row, row_count) in row_factories.items()
        },
        "cost_sources": [
            rows.source(
                AWS, "AWS", markup_percent=10.0, currency="EUR", exchange_rate=0.8
            ),
            rows.source(
                AZURE,
                "Azure",
                markup_percent=-5.0,
                currency="USD",
                exchange_rate=1.0,
                pending_delete=True,
            ),
            rows.source(GCP, "GCP", currency="XXX", exchange_rate=0.0),
            rows.source(77, "Cluster", cluster_id="silent"),
            rows.source(
                CLUSTER,
                "Cluster",
                markup_percent=20.0,
                cluster_id="",
                price_lists=_random_price_lists(dice),
            ),
            rows.source(
                OTHER_CLUSTER,
                "Cluster",
                cluster_id="other-id",
                distribution="memory",
                currency="EUR",
                exchange_rate=0.9,
                price_lists=_random_price_lists(dice),
            ),
        ],
        "tag_keys": [
            rows.tag_key(
                provider,
                key,
                key != "disabled",
                parent_key=parent_keys.get(key),
                changed_at=changed_at,
            )
            for provider, changed_at in (
                ("AWS", utc_timestamp("03-01")),
                ("Azure", utc_timestamp("02-29 23:59")),
                ("GCP", None),
                ("Cluster", None),
            )
            for key in registered_keys
        ],
        "org_units": _random_org_units(dice),
    }
