"""Tests for report deltas and sort order, using hand-calculated values."""

from __future__ import annotations

import pytest

from spendloom.functions.frames import with_columns, sum_measures
from spendloom.operators.cloud_lines import read_line_items, aggregate_daily_lines
from spendloom.operators.reports.selection import Period
from spendloom.plans.reporting import SortKey, ReportRequest, build_report_from_rows
from spendloom.queries.reports import report_period_delta
from tests.comparing import collect_rows
from tests.rows import GCP, aws_line, utc_date, gcp_line, source

pytestmark = pytest.mark.slow

MARCH = Period.month(utc_date("03-14"))


def charges(*rows: tuple[str, str, float]) -> list[dict]:
    return [
        aws_line(usage_date, cost, lineitem_productcode=service)
        for usage_date, service, cost in rows
    ]


def run_report(
    inputs,
    columns: str,
    period: Period = MARCH,
    provider: str = "AWS",
    **options: object,
) -> list[tuple]:
    daily_df = aggregate_daily_lines(
        read_line_items(inputs, [provider]),
        ["service"],
        **sum_measures("cost", "credit_amount"),
    )
    request = ReportRequest(provider, "costs", period, group_by=["service"], **options)
    result_df = build_report_from_rows(
        request, with_columns(daily_df, unblended_cost="cost"), inputs["cost_sources"]
    )
    return collect_rows(result_df.selectExpr(*columns.split()))


def test_zero_filled_day_includes_previous_period_cost(inputs_of):
    inputs = inputs_of(
        aws_line_items=charges(("02-02", "a", 7), ("03-01", "a", 9), ("03-02", "b", 1))
    )
    rows = run_report(
        inputs,
        "day(period_start) service previous delta_value",
        limit=1,
        delta="total_cost",
    )
    assert rows == [
        (1, "a", 0, 9),
        (1, "Other", 0, 0),
        (2, "a", 7, -7),
        (2, "Other", 0, 1),
    ]


@pytest.mark.parametrize("limit", [None, 1])
def test_total_delta_compares_only_days_with_current_cost(spark, inputs_of, limit):
    inputs = inputs_of(
        aws_line_items=charges(
            ("02-01", "a", 2),
            ("02-01", "gone", 3),
            ("02-09", "a", 100),
            ("03-01", "a", 4),
        )
    )
    assert run_report(
        inputs, "delta_value", delta="total_cost", with_total=True, limit=limit
    )[-1] == (-1,)
    assert collect_rows(
        report_period_delta(spark, inputs.folder)
        .where("is_total")
        .select("delta_value")
    ) == [(-1,)]


def test_last_day_of_short_month_is_compared_with_single_day_of_previous_month(
    spark, inputs_of
):
    january_charges = [("01-29", "a", 1), ("01-30", "a", 2), ("01-31", "a", 4)]
    inputs = inputs_of(aws_line_items=charges(*january_charges, ("02-29", "a", 8)))
    assert run_report(
        inputs, "previous", Period.month(utc_date("02-29")), delta="total_cost"
    ) == [(1,)]
    assert collect_rows(
        report_period_delta(spark, inputs.folder, utc_date("02-29")).select(
            "previous_cost"
        )
    ) == [(1,), (1,)]


@pytest.mark.parametrize("limit", [None, 4])
def test_sorts_all_days_by_selected_day_and_breaks_ties_with_secondary_keys(
    inputs_of, limit
):
    first_day_charges = [
        ("03-01", "a", 9),
        ("03-01", "b", 1),
        ("03-01", "c", 2),
        ("03-01", "d", 3),
    ]
    inputs = inputs_of(
        aws_line_items=charges(
            *first_day_charges,
            ("03-02", "b", -5),
            ("03-02", "c", -6),
            ("03-02", "d", -6),
        )
    )
    for descending, expected in ((True, "bdca"), (False, "dcba")):
        sort_keys = [
            SortKey("total_cost", descending, on_day=utc_date("03-02")),
            "total_cost",
        ]
        rows = run_report(
            inputs, "rank_no service", order_by=sort_keys, limit=limit, numbered=True
        )
        assert rows[:4] == list(enumerate(expected, 1))


def test_infrastructure_cost_includes_credits(inputs_of):
    inputs = inputs_of(
        gcp_line_items=[gcp_line("03-01", 10.0, credits={"amount": -4})],
        cost_sources=[source(GCP, "GCP", markup_percent=50.0, exchange_rate=2.0)],
    )
    columns = "raw_cost markup_cost credit_amount infrastructure_cost supplementary_cost total_cost"
    assert run_report(inputs, columns, provider="GCP") == [(5, 2.5, -2, 5.5, 0, 5.5)]
