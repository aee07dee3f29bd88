"""Tests for each charge type and cloud disk cost allocation, using hand-calculated values with codegen enabled.

February 2024 has 29 days, so a monthly rate of 290 is 10 per day.
"""

from __future__ import annotations

import pytest

from spendloom import Inputs
from spendloom.functions.frames import aggregate
from spendloom.plans.cost_model import CostModel
from spendloom.queries import attribution
from tests.comparing import assert_rows_equal
from tests.rows import (
    CLUSTER,
    GIB,
    aws_line,
    azure_line,
    utc_date,
    gcp_line,
    gpu_hour,
    gpu_node,
    vm_hour,
    pod_hour,
    price_list,
    rate,
    usage_record,
    source,
    tag_key,
    volume_hour,
    write_tables,
)

pytestmark = pytest.mark.slow

WEB, DB = {"app": "web"}, {"app": "db"}


def make_app_tag_rates(
    metric: str, web_rate: float, default_rate: float | None = None
) -> list[dict]:
    return [
        rate(metric, web_rate, tag_key="app", tag_value="web"),
        rate(metric, default_rate, tag_key="app", is_default=True),
    ]


@pytest.fixture
def model(compiling_spark, tmp_path):
    def build_cost_model(rates: list[dict], **input_tables: list[dict]) -> CostModel:
        settings = {
            "cost_sources": [
                source(CLUSTER, "Cluster", price_lists=[price_list(*rates)])
            ]
        }
        folder = write_tables(
            tmp_path, tag_keys=[tag_key("Cluster", "app")], **settings, **input_tables
        )
        return CostModel(Inputs(compiling_spark, folder))

    return build_cost_model


def test_usage_is_charged_at_label_rate_with_default_fallback(model):
    pods = [
        pod_hour(cores=2, pod_labels=WEB),
        pod_hour(cores=1, pod_labels=DB),
        pod_hour(cores=1),
    ]
    costs_df = model(
        make_app_tag_rates("cpu_core_usage_per_hour", 3.0, 0.5), pod_usage=pods
    ).label_usage_costs
    assert_rows_equal(
        costs_df.select("tag_value", "by_default", "cost"),
        [("web", False, 6.0), ("db", True, 0.5)],
    )


def test_each_rate_for_same_metric_is_billed_under_its_latest_name(model):
    metric = "cpu_core_usage_per_hour"
    common_columns = {
        "source_id": CLUSTER,
        "list_name": "list",
        "metric": metric,
        "cost_type": "Infrastructure",
    }
    rate_names = [
        {
            **common_columns,
            "rate_name_id": rate_name_id,
            "entry_no": entry_no,
            "tag_key": key,
            "custom_name": name,
        }
        for rate_name_id, (entry_no, key, name) in enumerate(
            [(2, None, "Old"), (2, None, "Support"), (1, "app", "Licence")]
        )
    ]
    rates = [
        rate(metric, 1.0),
        rate(metric, None),
        rate(metric, 0.25),
        *make_app_tag_rates(metric, 2.0),
    ]
    costs_df = model(
        rates, pod_usage=[pod_hour(cores=4, pod_labels=WEB)], rate_names=rate_names
    ).costs_by_rate_name
    shop_costs_df = costs_df.where("namespace = 'shop'").select(
        "rate_name", "infrastructure_cost"
    )
    assert_rows_equal(
        shop_costs_df, [(metric, 4.0), ("Support", 1.0), ("Licence", 8.0)]
    )


def test_pvc_rate_is_split_across_matching_claims(model):
    volumes = [
        volume_hour("a", labels=WEB),
        volume_hour("b", labels=DB),
        volume_hour("c"),
        volume_hour("d"),
    ]
    cost_model = model(
        [
            rate("pvc_cost_per_month", 290.0),
            *make_app_tag_rates("pvc_cost_per_month", 58.0),
        ],
        storage_usage=volumes,
    )
    expected = [*((claim, None, 2.5) for claim in "abcd"), ("a", "app", 1.0)]
    assert_rows_equal(
        cost_model.claim_costs.select("claim", "tag_key", "cost"), expected
    )
    assert_rows_equal(
        cost_model.costs_by_labels.select("labels", "total_cost"),
        [("app=web", 3.5), ("app=db", 2.5), ("", 5.0)],
    )


def test_node_label_rate_is_attributed_only_to_matching_label(model):
    cost_model = model(
        make_app_tag_rates("node_cost_per_month", 1160.0),
        pod_usage=[pod_hour(pod_labels=WEB), pod_hour(pod_labels=DB)],
    )
    assert_rows_equal(
        cost_model.node_label_costs.select("namespace", "cost"),
        [("shop", 10.0), ("Worker unallocated", 30.0)],
    )
    assert_rows_equal(
        cost_model.costs_by_labels.where("total_cost <> 0").select(
            "namespace", "labels", "total_cost"
        ),
        [("shop", "app=web", 10.0), ("Worker unallocated", "app=web", 30.0)],
    )


def test_project_fee_is_split_across_nodes_and_excludes_platform_namespaces(model):
    labels = [
        usage_record(kind="namespace", entity=name, labels=WEB)
        for name in ("shop", "kube-dns")
    ]
    pods = [pod_hour(), pod_hour(node="node-b"), pod_hour(namespace="kube-dns")]
    costs_df = model(
        make_app_tag_rates("project_per_month", 290.0),
        pod_usage=pods,
        cluster_labels=labels,
    ).project_label_costs
    assert_rows_equal(
        costs_df.select("namespace", "node", "cost"),
        [("shop", "node-a", 5.0), ("shop", "node-b", 5.0)],
    )


def test_hourly_monthly_and_per_core_vm_rates_apply_only_to_vm_pods(model):
    rates = [
        rate("vm_cost_per_hour", 1.0),
        rate("vm_core_cost_per_hour", 0.5),
        rate("vm_cost_per_month", 290.0),
        *make_app_tag_rates("vm_core_cost_per_month", 58.0),
    ]
    pods = [
        pod_hour(pod_labels={"vm_kubevirt_io_name": "vm", **WEB}),
        pod_hour(pod_labels=DB),
    ]
    cost_model = model(
        rates, vm_usage=[vm_hour("02-01 01:00"), vm_hour("02-01 02:00")], pod_usage=pods
    )
    assert_rows_equal(
        cost_model.virtual_machine_costs.select("metric", "cost"),
        zip((entry["metric"] for entry in rates), (2.0, 4.0, 10.0, 8.0)),
    )
    label_costs_df = cost_model.costs_by_labels.select("labels", "total_cost")
    assert_rows_equal(
        label_costs_df, [("app=web|vm_kubevirt_io_name=vm", 24.0), ("app=db", 0.0)]
    )


def test_gpu_cost_is_prorated_by_slice_and_idle_cost_is_distributed_after_month_end(
    model,
):
    # The GPU costs 7 per hour, or 1 per slice-hour.
    cost_model = model(
        [rate("gpu_cost_per_month", 7 * 24 * 29.0, tag_key="nvidia", tag_value="A100")],
        gpu_usage=[gpu_hour("shop", "3g.20gb"), gpu_hour("search", "1g.5gb")],
        cluster_labels=[gpu_node()],
        pod_usage=[pod_hour(pod="trainer", pod_labels=WEB), pod_hour(pod_labels=DB)],
    )
    assert_rows_equal(
        cost_model.gpu_used_costs.select("namespace", "cost"),
        [("shop", 3.0), ("search", 1.0)],
    )
    assert_rows_equal(
        cost_model.gpu_idle_costs.select("idle_slice_hours", "cost"), [(3.0, 3.0)]
    )
    distributed_df = cost_model.distributed_gpus(utc_date("03-01")).select(
        "namespace", "distributed_cost"
    )
    assert_rows_equal(
        distributed_df, [("shop", 2.25), ("search", 0.75), ("GPU unallocated", -3.0)]
    )
    assert cost_model.distributed_gpus(utc_date("02-29")).isEmpty()
    shop_costs_df = cost_model.costs_by_labels.where("namespace = 'shop'").select(
        "labels", "total_cost"
    )
    assert_rows_equal(shop_costs_df, [("app=web", 3.0), ("app=db", 0.0)])


def test_derives_disk_capacity_and_prorates_volume_cost_for_each_provider(
    compiling_spark, tmp_path
):
    # One hour of a 128 GiB disk costs 0.128 at a monthly rate of 0.696 per GiB.
    folder = write_tables(
        tmp_path,
        aws_line_items=[
            aws_line(
                cost=0.128, lineitem_resourceid="disk-aws", lineitem_unblendedrate=0.696
            )
        ],
        azure_line_items=[
            azure_line(
                cost=0.128, resourceid="/disks/disk-azure", metername="P10 LRS Disk"
            )
        ],
        gcp_line_items=[
            gcp_line(
                cost=0.128, resource_name="disk-gcp", usage_amount=128 * GIB * 3600
            )
        ],
        storage_usage=[
            volume_hour(name, 32, csi_volume_handle=f"disk-{name}")
            for name in ("aws", "azure", "gcp")
        ],
    )
    assert_rows_equal(
        attribution.cloud_disk_capacity(compiling_spark, folder).select("capacity_gib"),
        [(128.0,)] * 3,
    )
    cost_split_df = attribution.cloud_volume_cost_split(compiling_spark, folder)
    assert_rows_equal(
        aggregate(cost_split_df, ["provider_type", "namespace"], cost="sum(cost)").drop(
            "provider_type"
        ),
        [("shop", 0.032), ("Storage unattributed", 0.096)] * 3,
    )
