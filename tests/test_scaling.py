"""Scalability tests for query plans and operators on large or skewed data."""

from __future__ import annotations

import random
import re
from itertools import pairwise
from threading import Event

import pytest
from pyspark.sql import DataFrameWriter

from spendloom import Inputs, Scope
from spendloom.functions import csv_text
from spendloom.functions.frames import select_columns
from spendloom.operators.cloud_lines import aggregate_daily_costs
from spendloom.operators.containment import find_substring_matches
from spendloom.operators.cost_shares import compute_volume_shares
from spendloom.operators.numbering import with_row_numbers
from spendloom.operators.projects import STORAGE_UNATTRIBUTED
from spendloom.operators.resource_matching import RESOURCE_DAY_KEYS
from spendloom.plans import cost_model, shared
from spendloom.plans.attribution import Attribution
from spendloom.plans.cloud_summaries import read_scoped_lines
from spendloom.plans.cluster_days import store_daily_cluster_tables
from spendloom.queries import clusters, pricing, reports, tags
from tests.comparing import assert_rows_equal
from tests.rows import aws_line, utc_date, pod_hour, tag_key


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def init_spy(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans


def get_broadcast_join_keys(plans: list[str]) -> list[set[str]]:
    """Return the key columns of each broadcast hash join."""
    joins = re.findall(r"BroadcastHashJoin \[(.*?)\], \[", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", keys)) for keys in joins]


def get_daily_broadcast_join_keys(plans: list[str]) -> list[set[str]]:
    """Return the keys of broadcast joins between tables with many rows per source and day."""
    return [
        keys
        for keys in get_broadcast_join_keys(plans)
        if "usage_date" in keys and keys != {"source_id", "usage_date"}
    ]


def test_scoped_scan_pushes_down_filters_and_prunes_columns(spark, sample_dir, capsys):
    scope = Scope([5], utc_date("02-01"), utc_date("02-02"))
    aggregate_daily_costs(
        read_scoped_lines(Inputs(spark, sample_dir), scope, ("AWS",))
    ).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert all(
        part in pushed_filters
        for part in (
            "EqualTo(source_id,5)",
            "GreaterThanOrEqual(lineitem_",
            "LessThan(lineitem_",
        )
    )
    read_schema = re.search("ReadSchema: (.*)", plan)[1]
    assert (
        read_schema
        == "struct<source_id:bigint,lineitem_usagestartdate:timestamp,lineitem_unblendedcost:double>"
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.report_costs_by_tag,
        clusters.cluster_pod_daily_summary,
        tags.label_set_hashes,
    ],
)
def test_labels_are_parsed_after_aggregating_hourly_rows(
    spark, sample_dir, query, capsys
):
    query(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    scan_stages = re.findall(
        r"^\(\d+\) Scan parquet.*?^\(\d+\) \w*Exchange", plan, re.MULTILINE | re.DOTALL
    )
    assert "from_json" in plan and scan_stages
    assert not any("from_json" in stage for stage in scan_stages)


@pytest.mark.slow
def test_attribution_and_pricing_use_only_equi_joins_and_no_python_udfs(
    spark, sample_dir, monkeypatch
):
    plans = []
    original_materialize = shared.materialize

    def materialize_spy(df, purpose):
        plans.append(get_physical_plan(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(shared, "materialize", materialize_spy)
    plans.append(get_physical_plan(reports.report_project_costs(spark, sample_dir)))
    assert len(plans) > 10
    assert not re.search(
        "NestedLoop|Cartesian|Python|SinglePartition", "\n".join(plans)
    )


@pytest.mark.slow
def test_line_items_differing_only_in_unmatched_tags_reuse_cost_shares(inputs_of):
    tagged_lines = [
        aws_line(resourcetags={"app": "shop", "Name": f"queue-{i}"}) for i in range(200)
    ]
    attribution = Attribution(
        inputs_of(
            aws_line_items=[aws_line(lineitem_resourceid="i-aaa"), *tagged_lines],
            pod_usage=[
                pod_hour(namespace=f"team-{i}", pod_labels={"app": "Shop"})
                for i in range(5)
            ],
            tag_keys=[
                tag_key("AWS", "app"),
                tag_key("AWS", "Name"),
                tag_key("Cluster", "app"),
            ],
        )
    )
    assert_rows_equal(attribution.tag_shares.select("fraction"), [(1.0,)] * 5)
    assert_rows_equal(attribution.tag_lines.select("part"), [(0.2,)] * 200)


@pytest.mark.slow
def test_common_tag_shares_are_reused_regardless_of_other_tag_matches(inputs_of):
    count = 60
    tagged_lines = [
        aws_line(cost=count + 1, resourcetags={"env": "prod", "app": f"app-{n}"})
        for n in range(count)
    ]
    prod_pods = [
        pod_hour(namespace=f"prod-{n}", pod_labels={"env": "prod", "app": f"app-{n}"})
        for n in range(count)
    ]
    staging_pods = [
        pod_hour(namespace=f"stage-{n}", pod_labels={"app": f"app-{n}"})
        for n in range(count)
    ]
    attribution = Attribution(
        inputs_of(
            aws_line_items=[
                aws_line(cost=0.0, lineitem_resourceid="i-aaa"),
                *tagged_lines,
            ],
            pod_usage=prod_pods + staging_pods,
            tag_keys=[
                tag_key(provider, key)
                for provider in ("AWS", "Cluster")
                for key in ("env", "app")
            ],
        )
    )
    assert attribution.tag_shares.count() == 2 * count
    expected = [
        (f"{env}-{n}", cost)
        for env, cost in (("prod", float(count)), ("stage", 1.0))
        for n in range(count)
    ]
    assert_rows_equal(
        attribution.summary(["namespace"], ["cost"])
        .where("cost > 0")
        .select("namespace", "cost"),
        expected,
    )


@pytest.mark.slow
def test_node_resources_are_not_cross_joined_with_projects(inputs_of):
    inputs = inputs_of(
        aws_line_items=[
            aws_line(lineitem_resourceid=f"i-aaa/part-{i}") for i in range(40)
        ],
        pod_usage=[pod_hour(cores=0.1, namespace=f"team-{i}") for i in range(30)],
    )
    attribution = Attribution(inputs)
    assert attribution.node_shares.count() == 31
    expected = [("Worker unallocated", 10.0), *((f"team-{i}", 1.0) for i in range(30))]
    assert_rows_equal(
        attribution.summary(["namespace"], ["cost"]).select("namespace", "cost"),
        expected,
    )


@pytest.mark.parametrize("shortest", [0, 3, 20])
def test_substring_join_matches_brute_force_result(spark, shortest):
    rng = random.Random(shortest)
    texts = [
        "".join(rng.choices("ab%\U0001f600", k=rng.randrange(40))) for _ in range(150)
    ]
    substrings = (
        text[rng.randrange(5) :][: shortest + rng.randrange(6)] for text in texts
    )
    fragments = [substring for substring in substrings if len(substring) >= shortest]
    matches_df = find_substring_matches(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        spark.createDataFrame(
            [(fragment,) for fragment in [*fragments, None]], "fragment string"
        ),
    )
    expected = {
        (text, fragment)
        for text in texts
        for fragment in fragments
        if fragment and fragment in text
    }
    assert_rows_equal(matches_df.select("text", "fragment"), expected)


def test_row_numbers_are_contiguous_when_group_spans_partitions(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 10 = 0, NULL, 'hot') AS key", "-id AS value"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_numbers(df, ["key"], ["value"], "position")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value)"
    )
    assert_rows_equal(numbered_df, expected_df.collect())


def test_shared_disk_volumes_are_aggregated_before_window_functions(spark):
    ids_df = spark.range(1200)
    disk_keys = dict.fromkeys(RESOURCE_DAY_KEYS, "'same'")
    matches_df = select_columns(
        ids_df,
        **disk_keys,
        cluster_source_id="id % 2",
        kind="'volume'",
        target="id",
        capacity_gib="2000D",
    )
    claim_columns = {"claim": "id", "namespace": "string(id % 3)", "capacity_gib": "1D"}
    shares_df = compute_volume_shares(
        matches_df,
        select_columns(
            ids_df, **disk_keys, source_id="id % 2", volume="id", **claim_columns
        ),
    )
    assert_rows_equal(
        list(
            map(
                tuple,
                shares_df.select(
                    "cluster_source_id", "namespace", "fraction"
                ).collect(),
            )
        ),
        [(cluster, namespace, 0.1) for cluster in (0, 1) for namespace in "012"]
        + [(cluster, STORAGE_UNATTRIBUTED, 0.2) for cluster in (0, 1)],
    )
    operators = re.findall(
        r"[+:]- (?!Sort |Exchange |Project )(\w+)", get_physical_plan(shares_df)
    )
    assert all(
        "Aggregate" in child
        for parent, child in pairwise(operators)
        if parent == "Window"
    )


@pytest.mark.slow
def test_costs_by_labels_does_not_broadcast_daily_tables(
    spark, awkward_dir, written_plans
):
    written_plans.append(
        get_physical_plan(pricing.cluster_costs_by_labels(spark, awkward_dir))
    )
    assert {"source_id"} in get_broadcast_join_keys(written_plans)
    assert not get_daily_broadcast_join_keys(written_plans)


@pytest.mark.slow
def test_running_hours_are_computed_once_and_redistribution_skips_labels(
    inputs_of, warehouse, written_plans
):
    inputs = inputs_of(
        aws_line_items=[aws_line(lineitem_resourceid="i-aaa")], pod_usage=[pod_hour()]
    )
    model = cost_model.CostModel(inputs, warehouse=warehouse)
    store_daily_cluster_tables(model.clusters, warehouse)
    cost_model.store_cost_facts(model, warehouse, utc_date("03-01"))
    assert sum("count(distinct interval_start" in plan for plan in written_plans) == 1

    written_plans.clear()
    cost_model.redistribute(inputs, warehouse, utc_date("03-01"))
    assert written_plans and not any("label_set" in plan for plan in written_plans)


def test_pricing_runs_concurrently_with_usage_rollups(
    inputs_of, warehouse, monkeypatch
):
    pricing_started, wait_results = Event(), []
    monkeypatch.setattr(
        cost_model.CostModel, "costs", property(lambda model: pricing_started.set())
    )
    monkeypatch.setattr(
        cost_model,
        "store_rollups",
        lambda *args: wait_results.append(pricing_started.wait(10)),
    )
    cost_model.store_cluster_rollups(
        cost_model.CostModel(inputs_of(pod_usage=[pod_hour()])), warehouse
    )
    assert wait_results == [True, True]


def test_fast_paths_for_unquoted_records_and_short_numbers_match_full_parsing(spark):
    records = ["a,,b", ",", " a, ,", 'a,"b,c",""', 'a"b,c', None]
    records += ["1e19", "2E18", "1e18", "9" * 18, "2" + "0" * 18, "none"]
    parsed_df = select_columns(
        spark.createDataFrame([(record,) for record in records], "record string"),
        cells=csv_text.cells("record"),
        fields=csv_text.fields("record"),
        exceeds=csv_text.exceeds("record", 1e18),
        number=csv_text.number("record"),
    )
    assert "split(" in get_physical_plan(parsed_df)
    for row in parsed_df.collect():
        assert row.cells == (row.fields and [field or None for field in row.fields])
        assert row.exceeds == (row.number > 1e18)
