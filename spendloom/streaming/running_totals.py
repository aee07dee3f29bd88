"""Streaming aggregates that handle late and out-of-order line items.

Bills are corrected weeks later and no line item may be dropped, so a watermark could never evict the state of a
streaming aggregation. The state is stored in a table instead, with two alternating slots per partition (e.g. a day).
Each micro-batch merges its partial aggregates with those of the latest prior batch and writes them to the other slot.
A replayed batch reads the same prior state, so replays are idempotent. The state does not grow with the number
of batches, and executors are stateless between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendloom.functions.dates import USAGE_MONTH, utc_day
from spendloom.functions.frames import (
    aggregate,
    with_columns,
    join_null_safe,
    max_measures,
    select_columns,
    sum_measures,
    texts,
    zero_snapped_sum_measures,
)
from spendloom.operators.cloud_lines import normalize_line_items, invoice_month_position
from spendloom.operators.cluster_usage import POD_HOUR_SUMS
from spendloom.plans import tables
from spendloom.sources.inputs import Inputs
from spendloom.sources.scratch import materialize
from spendloom.sources.warehouse import Table, Warehouse
from spendloom.streaming.micro_batches import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    start_stream,
)

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingAggregate:
    """An incremental aggregate of the input table `lines`, written to `result` by overwriting affected partitions.

    `select` projects columns on the streaming DataFrame, where column pruning still reaches the scan. `reduce` computes
    the partial aggregates of one micro-batch, which are merged by summing the `summed` columns and taking the maximum
    of the `greatest` columns. `combine` computes the final result from the merged partials.
    """

    lines: str
    result: Table
    select: Transform
    reduce: Transform
    combine: Transform
    summed: tuple[str, ...]
    greatest: tuple[str, ...] = ()

    def apply_batch(
        self, warehouse: Warehouse, batch: DataFrame, batch_id: int
    ) -> None:
        state_table = tables.STREAM_PARTIALS[self.result]
        partition_keys = self.result.partition_by
        partials_df = materialize(self.reduce(batch), "partials")
        state_df = with_columns(partials_df, slot="0")
        if warehouse.exists(state_table):
            history_df = warehouse.read(
                state_table, aggregate(partials_df, partition_keys)
            ).where(f"batch_id < {batch_id}")
            latest_batch_df = aggregate(
                history_df,
                partition_keys,
                batch_id="max(batch_id)",
                slot="1 - max_by(slot, batch_id)",
            )
            prior_state_df = join_null_safe(
                history_df,
                latest_batch_df.drop("slot"),
                [*partition_keys, "batch_id"],
                "semi",
            )
            measures = {
                **sum_measures("line_count", *self.summed),
                **max_measures(*self.greatest),
            }
            group_keys = [name for name in partials_df.columns if name not in measures]
            merged_df = aggregate(
                partials_df.union(prior_state_df.select(partials_df.columns)),
                group_keys,
                **measures,
            )
            with_slot_df = join_null_safe(
                merged_df, latest_batch_df.drop("batch_id"), partition_keys, "left"
            )
            state_df = materialize(with_slot_df.fillna({"slot": 0}), "partials")
        warehouse.overwrite(
            state_table, with_columns(state_df, batch_id=f"{batch_id}L")
        )
        warehouse.overwrite(self.result, self.combine(state_df))

    def start(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        pace: TriggerConfig = CATCH_UP_TRIGGER,
    ) -> StreamingQuery:
        """Start a streaming query that incrementally updates the result table from the input table."""
        stream_df = self.select(inputs.stream(self.lines, pace.files_per_batch))
        return start_stream(
            stream_df, warehouse, self.result.name, self.apply_batch, pace
        )


_SOURCE_DAY_KEYS = ("source_id", "usage_month", "usage_date")

_AWS_KEYS = [
    *_SOURCE_DAY_KEYS,
    "account_id",
    "resource_id",
    "product_code",
    "line_type",
    "usage_type",
]
_AWS_AMOUNTS = {
    "usage_amount": "quantity",
    "unblended_cost": "cost",
    "blended_cost": "blended_cost",
    "savingsplan_cost": "savingsplan_cost",
}


def _select_aws(lines: DataFrame) -> DataFrame:
    return select_columns(
        normalize_line_items("AWS", lines),
        *_AWS_KEYS,
        "currency",
        "unblended_rate",
        **_AWS_AMOUNTS,
    )


def _reduce_aws(batch: DataFrame) -> DataFrame:
    measures = {
        "line_count": "count(*)",
        **sum_measures(*_AWS_AMOUNTS),
        **max_measures("unblended_rate"),
    }
    return aggregate(batch, [*_AWS_KEYS, "currency"], **measures)


def _combine_aws(partials: DataFrame) -> DataFrame:
    measures = {
        **sum_measures("line_count"),
        **zero_snapped_sum_measures(*_AWS_AMOUNTS),
        **max_measures("unblended_rate", "currency"),
    }
    return aggregate(partials, _AWS_KEYS, **measures)


AWS_DAILY_LINES = StreamingAggregate(
    "aws_line_items",
    tables.LIVE_AWS_LINES,
    _select_aws,
    _reduce_aws,
    _combine_aws,
    summed=tuple(_AWS_AMOUNTS),
    greatest=("unblended_rate",),
)

_POD_KEYS = [*_SOURCE_DAY_KEYS, "namespace", "node"]
_POD_HOURS = [
    "cpu_usage_hours",
    "memory_usage_hours",
    "cpu_effective_hours",
    "memory_effective_hours",
]


def _select_pods(readings: DataFrame) -> DataFrame:
    return select_columns(
        readings,
        "source_id",
        "interval_start",
        "pod_usage_cpu_core_seconds",
        "pod_request_cpu_core_seconds",
        "pod_usage_memory_byte_seconds",
        "pod_request_memory_byte_seconds",
        **texts("namespace", "node", "pod"),
        usage_date=utc_day("interval_start"),
        usage_month=USAGE_MONTH,
    )


def _reduce_pods(batch: DataFrame) -> DataFrame:
    """Compute partial aggregates per pod, so the distinct pod count stays exact across batches."""
    hour_measures = {name: POD_HOUR_SUMS[name] for name in _POD_HOURS}
    return aggregate(
        batch,
        [*_POD_KEYS, "pod"],
        line_count="count(*)",
        **hour_measures,
        last_interval="max(interval_start)",
    )


def _combine_pods(partials: DataFrame) -> DataFrame:
    count_measures = {**sum_measures("line_count"), "pod_count": "count(DISTINCT pod)"}
    return aggregate(
        partials,
        _POD_KEYS,
        **count_measures,
        **zero_snapped_sum_measures(*_POD_HOURS),
        **max_measures("last_interval"),
    )


PROJECT_DAILY_USAGE = StreamingAggregate(
    "pod_usage",
    tables.LIVE_PROJECT_USAGE,
    _select_pods,
    _reduce_pods,
    _combine_pods,
    summed=tuple(_POD_HOURS),
    greatest=("last_interval",),
)

_INVOICE_KEYS = ("source_id", "invoice_month")


def _select_invoices(lines: DataFrame) -> DataFrame:
    return normalize_line_items("GCP", lines).select(
        *_INVOICE_KEYS, "usage_date", "cost", "credit_amount"
    )


def _reduce_invoices(batch: DataFrame) -> DataFrame:
    return aggregate(
        batch,
        [*_INVOICE_KEYS, "usage_date"],
        line_count="count(*)",
        **sum_measures("cost", "credit_amount"),
    )


def _combine_invoices(partials: DataFrame) -> DataFrame:
    return aggregate(
        partials,
        [*_INVOICE_KEYS, f"{invoice_month_position()} AS placement"],
        **sum_measures("line_count"),
        **zero_snapped_sum_measures("cost", "credit_amount"),
        first_day="min(usage_date)",
        last_day="max(usage_date)",
    )


INVOICE_CROSSOVER = StreamingAggregate(
    "gcp_line_items",
    tables.LIVE_INVOICE_CROSSOVER,
    _select_invoices,
    _reduce_invoices,
    _combine_invoices,
    summed=("cost", "credit_amount"),
)


def follow_aws_lines(
    inputs: Inputs, warehouse: Warehouse, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Start a stream that aggregates hourly AWS line items into daily totals per resource."""
    return AWS_DAILY_LINES.start(inputs, warehouse, pace)


def follow_pod_usage(
    inputs: Inputs, warehouse: Warehouse, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Start a stream that aggregates pod usage records into daily usage per project and node."""
    return PROJECT_DAILY_USAGE.start(inputs, warehouse, pace)


def follow_gcp_invoices(
    inputs: Inputs, warehouse: Warehouse, pace: TriggerConfig = CATCH_UP_TRIGGER
) -> StreamingQuery:
    """Start a stream that tracks each GCP invoice's usage date range and its cost outside the invoice month."""
    return INVOICE_CROSSOVER.start(inputs, warehouse, pace)
