"""Command-line interface for running warehouse jobs, reports and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendloom.operators.cloud_lines import CLOUDS
from spendloom.operators.reports.selection import FieldFilter, Period
from spendloom.operators.vendor_spend import Vendor
from spendloom.plans import (
    attribution,
    cloud_processing,
    cloud_summaries,
    cluster_days,
    cluster_processing,
    cost_model,
    daily_run,
    exports,
    file_ledger,
    landing,
    markup,
    metering,
    reconciliation,
    reporting,
    retention,
    tag_mapping,
    tags,
    updates,
)
from spendloom.plans.report_types import REPORT_TYPES
from spendloom.queries.catalog import get_all_queries
from spendloom.session import build_session
from spendloom.sources.inputs import Inputs
from spendloom.sources.report_folder import read_report_folder
from spendloom.sources.schemas import TABLE_SCHEMAS
from spendloom.sources.scope import FULL_SCOPE, Scope
from spendloom.sources.scratch import scratch_space
from spendloom.sources.warehouse import MissingTableError, Warehouse
from spendloom.streaming import cluster_reports, running_totals
from spendloom.streaming.micro_batches import TriggerConfig

JOBS: dict[str, Callable[..., object]] = {
    "daily": daily_run.run_daily,
    "update": updates.run_update,
    "archive-bills": file_ledger.archive_current_bills,
    "land-bills": landing.land_bills,
    "land-cluster-reports": landing.land_cluster_reports,
    "process-cloud-sources": cloud_processing.process_cloud_sources,
    "process-cluster-sources": cluster_processing.process_cluster_sources,
    "cloud-summary": cloud_summaries.refresh_summary,
    "cloud-rollups": cloud_summaries.refresh_rollups,
    "aws-categories": cloud_summaries.refresh_aws_categories,
    "aws-instances": cloud_summaries.refresh_instances,
    "account-costs": cloud_summaries.refresh_account_costs,
    "service-costs": cloud_summaries.refresh_service_costs,
    "org-tree": cloud_summaries.refresh_org_tree,
    "markup": markup.apply_markup,
    "nodes": cluster_days.refresh_nodes,
    "inventory": cluster_days.refresh_inventory,
    "cluster-usage": cluster_days.refresh_cluster_usage,
    "hosted-clusters": attribution.refresh_hosted_clusters,
    "cloud-on-cluster": attribution.refresh_cloud_on_cluster,
    "all-clouds-on-cluster": attribution.refresh_all_clouds_on_cluster,
    "infrastructure-costs": cost_model.refresh_infrastructure_costs,
    "cost-model": cost_model.apply_cost_model,
    "distribute-overhead": cost_model.distribute_overhead,
    "distribute-unattributed": cost_model.distribute_unattributed,
    "distribute-gpus": cost_model.distribute_gpus,
    "redistribute": cost_model.redistribute,
    "virtual-machines": cost_model.refresh_machine_costs,
    "discover-tag-keys": tags.discover_tag_keys,
    "cloud-tags": tags.refresh_cloud_tag_values,
    "category-keys": tags.refresh_category_keys,
    "cluster-labels": tags.refresh_cluster_label_values,
    "tag-index": tags.refresh_value_index,
    "tagged-amounts": tag_mapping.refresh_tagged_amounts,
    "tag-mapping": tag_mapping.apply_tag_mapping,
    "tag-change": tag_mapping.resummarize_after_tag_change,
    "metering-candidates": metering.find_metering_candidates,
    "export-aws-hours": metering.export_aws_hours,
    "extract-new-aws-hours": metering.extract_new_aws_hours,
    "send-azure-events": metering.send_azure_events,
    "export-vendor-spend": exports.export_vendor_spend,
    "export-lines": exports.export_lines,
    "validate-text": exports.validate_cluster_text,
    "reconcile-costs": reconciliation.reconcile_cloud_costs,
    "reconcile-usage": reconciliation.reconcile_cluster_usage,
    "store-copies": retention.store_copies,
    "remove-expired": retention.remove_expired,
    "remove-sources": retention.remove_sources,
    "follow-aws-lines": running_totals.follow_aws_lines,
    "follow-pod-usage": running_totals.follow_pod_usage,
    "follow-gcp-invoices": running_totals.follow_gcp_invoices,
    "follow-cluster-reports": cluster_reports.follow_cluster_reports,
}

# Job parameters exposed as CLI options of the same name.
_JOB_OPTIONS: dict[str, dict[str, object]] = {
    "provider": {"choices": CLOUDS},
    "providers": {"choices": CLOUDS, "nargs": "+"},
    "cluster_ids": {"type": int, "nargs": "+", "metavar": "SOURCE_ID"},
    "names": {"choices": list(TABLE_SCHEMAS), "nargs": "+", "metavar": "TABLE"},
    "as_of": {"type": date.fromisoformat, "help": "default: today"},
    "through": {
        "type": date.fromisoformat,
        "help": "last landing day; default: yesterday",
    },
    "invoice_month": {"metavar": "YYYYMM"},
    "changed_since": {"type": datetime.fromisoformat},
    "landed_since": {"type": datetime.fromisoformat},
    "landed_before": {"type": datetime.fromisoformat},
    "months_to_keep": {"type": int},
    "simulate": {"action": "store_const", "const": True},
    "strict": {"action": "store_const", "const": True},
    "vendor": {"type": lambda text: Vendor(**json.loads(text)), "metavar": "JSON"},
    "platform_patterns": {"nargs": "+", "metavar": "PATTERN"},
    "pools": {
        "type": json.loads,
        "metavar": "JSON",
        "help": 'such as {"gpu": "false", "worker": "source_id <> 7"}',
    },
    "enable": {"nargs": "+", "metavar": "KEY"},
    "disable": {"nargs": "+", "metavar": "KEY"},
    "pace": {
        "type": TriggerConfig,
        "metavar": "INTERVAL",
        "help": "keep a stream running, such as '5 minutes'",
    },
}


def _format_flag(name: str) -> str:
    return (
        "--source, --start or --end"
        if name == "scope"
        else "--" + name.replace("_", "-")
    )


def _parse_order(term: str) -> str | reporting.SortKey:
    key, day, direction = re.fullmatch(
        r"(.*?)(?:@([0-9-]{10}))?(?:/(asc|desc))?", term, re.DOTALL
    ).groups()
    return (
        reporting.SortKey(key, direction != "asc", day and date.fromisoformat(day))
        if day or direction
        else key
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; without it, rows are shown",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse_parser.add_argument(
        "--start", type=date.fromisoformat, help="first usage day"
    )
    warehouse_parser.add_argument(
        "--end", type=date.fromisoformat, help="last usage day"
    )

    parser = argparse.ArgumentParser(prog="spendloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list jobs and queries")
    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="QUERY")

    run_parser = subparsers.add_parser(
        "run", parents=[warehouse_parser], help="run a job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--source", type=int, nargs="+", metavar="SOURCE_ID")
    run_parser.add_argument(
        "--report-folder",
        help="read delivered CSV files from here instead of the table report_files",
    )
    run_parser.add_argument(
        "--landed",
        action="store_true",
        help="read the line tables that were landed in the warehouse",
    )
    for name, settings in _JOB_OPTIONS.items():
        run_parser.add_argument(_format_flag(name), **settings)

    report_parser = subparsers.add_parser(
        "report", parents=[warehouse_parser], help="answer a report request"
    )
    report_parser.add_argument("provider", choices=REPORT_TYPES)
    report_parser.add_argument("report_type")
    report_parser.add_argument("--group-by", nargs="+", metavar="FIELD")
    for name in ("filter", "exact", "exclude"):
        report_parser.add_argument(
            f"--{name}", nargs="+", default=[], metavar="FIELD=TEXT"
        )
    report_parser.add_argument("--show", nargs="+", metavar="MEASURE")
    report_parser.add_argument(
        "--order-by", nargs="+", type=_parse_order, metavar="KEY[@DAY][/asc|/desc]"
    )
    for name in ("resolution", "delta", "delta_against", "currency", "cost_type"):
        report_parser.add_argument(_format_flag(name))
    for name in ("limit", "offset"):
        report_parser.add_argument(_format_flag(name), type=int)
    report_parser.add_argument("--ascending", dest="descending", action="store_false")
    report_parser.add_argument("--numbered", action="store_true")
    report_parser.add_argument("--with-total", action="store_true")
    report_parser.add_argument(
        "--forecast",
        action="store_true",
        help="forecast the rest of the month after --end",
    )
    return parser


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments, excluding inputs and warehouse. Raise on missing or unsupported options."""
    parameters = inspect.signature(JOBS[args.job]).parameters
    job_kwargs = {name: getattr(args, name) for name in _JOB_OPTIONS}
    if "start" in parameters:
        job_kwargs.update(start=args.start, end=args.end, source=args.source)
    elif (scope := Scope(args.source, args.start, args.end)) != FULL_SCOPE:
        job_kwargs["scope"] = scope
    today = datetime.now(UTC).date()
    for name, default in (("as_of", today), ("through", today - timedelta(days=1))):
        if name in parameters:
            job_kwargs[name] = job_kwargs[name] or default
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }

    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    if missing := required - {"inputs", "warehouse", *job_kwargs}:
        raise ValueError(
            f"{args.job} needs {', '.join(map(_format_flag, sorted(missing)))}"
        )
    if unsupported := set(job_kwargs) - set(parameters):
        raise ValueError(
            f"{args.job} does not take {', '.join(map(_format_flag, sorted(unsupported)))}"
        )
    return job_kwargs


def _group_values_by_field(terms: Sequence[str]) -> dict[str, list[str]]:
    values_by_field: dict[str, list[str]] = {}
    for term in terms:
        field, separator, value = term.partition("=")
        if not separator:
            raise ValueError(f"{term!r} is not of the form FIELD=TEXT")
        values_by_field.setdefault(field, []).append(value)
    return values_by_field


def _build_report_request(args: argparse.Namespace) -> reporting.ReportRequest:
    end = args.end or datetime.now(UTC).date()
    partial = _group_values_by_field(args.filter)
    exact = _group_values_by_field(args.exact)
    request_fields = inspect.signature(reporting.ReportRequest).parameters
    return reporting.ReportRequest(
        period=Period(args.start, end) if args.start else Period.month(end),
        filters={
            field: FieldFilter(partial.get(field, ()), exact.get(field, ()))
            for field in {**partial, **exact}
        },
        exclusions={
            field: FieldFilter(values)
            for field, values in _group_values_by_field(args.exclude).items()
        },
        **{
            name: value
            for name, value in vars(args).items()
            if name in request_fields and value is not None
        },
    )


def _run_job(
    args: argparse.Namespace, job_kwargs: dict[str, object], inputs: Inputs
) -> object:
    job = JOBS[args.job]
    warehouse = Warehouse(inputs.spark, args.warehouse)
    if args.report_folder:
        inputs = inputs.with_tables(
            report_files=read_report_folder(inputs.spark, args.report_folder)
        )
    if args.landed:
        inputs = landing.with_landed_inputs(inputs, warehouse)
    if "inputs" in inspect.signature(job).parameters:
        job_kwargs = {"inputs": inputs, **job_kwargs}
    return job(warehouse=warehouse, **job_kwargs)


def _run_report(
    args: argparse.Namespace, request: reporting.ReportRequest, inputs: Inputs
) -> DataFrame:
    warehouse = Warehouse(inputs.spark, args.warehouse)
    sources = inputs["cost_sources"]
    try:
        if args.forecast:
            return reporting.build_forecast_report(
                request, warehouse, sources, request.period.end + timedelta(days=1)
            )
        return reporting.build_report(request, warehouse, sources)
    except (ValueError, MissingTableError) as error:
        raise SystemExit(f"spendloom: {error}") from error


def _output_result(result: object, output_path: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=60)


def _print_catalog() -> None:
    for heading, entries in (("Jobs", JOBS), ("Queries", get_all_queries())):
        print(f"{heading}:")
        for name, func in entries.items():
            print(f"  {name:32} {inspect.getdoc(func).splitlines()[0]}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command and clean up its intermediate results on exit."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return
    try:
        job_kwargs = _build_job_arguments(args) if args.command == "run" else {}
        request = _build_report_request(args) if args.command == "report" else None
    except ValueError as error:
        parser.error(str(error))

    spark = spark or build_session()
    inputs = Inputs(spark, args.data)
    with scratch_space(spark):
        if args.command == "query":
            result = get_all_queries()[args.name](spark, args.data)
        elif request:
            result = _run_report(args, request, inputs)
        else:
            result = _run_job(args, job_kwargs, inputs)
        _output_result(result, args.output)
