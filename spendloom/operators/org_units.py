"""AWS Organizations: point-in-time account membership, the organizational unit hierarchy, and subtree cost rollups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    over,
    select_columns,
    texts,
    union_all,
)
from spendloom.functions.sql import literal, is_in, zero_snapped_sum
from spendloom.sources.scratch import materialize

NO_ORG_UNIT = "No-org-unit"

_UNIT_KEYS = ["source_id", "org_unit_id"]
_ACCOUNT_KEYS = ["source_id", "account_id"]


def _normalize_org_units(org_units: DataFrame) -> DataFrame:
    return with_columns(
        org_units,
        **texts(
            "org_unit_id",
            "org_unit_name",
            "parent_unit_id",
            "account_id",
            "account_alias",
        ),
    )


def _is_valid_on(date_expr: str) -> str:
    return f"created_on <= {date_expr} AND (deleted_on IS NULL OR deleted_on > {date_expr})"


def filter_valid_on(org_units: DataFrame, as_of: date) -> DataFrame:
    """Return the unit and account rows that were created and not yet deleted as of the given date."""
    return _normalize_org_units(org_units).where(_is_valid_on(literal(as_of)))


def get_account_aliases(org_units: DataFrame) -> DataFrame:
    """Return each account's lexicographically greatest alias across all sources and dates."""
    return aggregate(
        _normalize_org_units(org_units),
        ["account_id"],
        account_alias="max(account_alias)",
    )


def _build_membership_periods(org_units: DataFrame) -> DataFrame:
    """Build non-overlapping membership periods for each account, resolving overlaps by the highest org_row_id."""
    account_rows = _normalize_org_units(org_units).where("account_id IS NOT NULL")
    change_dates = aggregate(
        account_rows,
        [
            *_ACCOUNT_KEYS,
            "explode(array_compact(array(created_on, deleted_on))) AS member_from",
        ],
    )
    periods = with_columns(
        change_dates,
        member_until=f"lead(member_from) {over(_ACCOUNT_KEYS, 'member_from')}",
    )
    return aggregate(
        periods.join(account_rows, _ACCOUNT_KEYS).where(_is_valid_on("member_from")),
        [
            "source_id AS member_source",
            "account_id AS member_account",
            "member_from",
            "member_until",
        ],
        org_unit_id="max_by(org_unit_id, org_row_id)",
        account_alias="max_by(account_alias, org_row_id)",
    )


def with_org_unit(daily_rows: DataFrame, org_units: DataFrame) -> DataFrame:
    """Add the org_unit_id and account_alias of each row's account as of its usage date, without duplicating rows."""
    join_condition = (
        "source_id = member_source AND account_id = member_account"
        " AND usage_date >= member_from AND (member_until IS NULL OR usage_date < member_until)"
    )
    joined = daily_rows.join(
        materialize(_build_membership_periods(org_units), "memberships"),
        F.expr(join_condition),
        "left",
    )
    return joined.drop("member_source", "member_account", "member_from", "member_until")


def _get_latest_records(rows: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    return aggregate(
        rows,
        keys,
        **{name: f"max_by({name}, struct(created_on, org_row_id))" for name in columns},
    )


def build_unit_paths(org_units: DataFrame, as_of: date) -> DataFrame:
    """Return every unit reachable from a root as of the given date, with `path` listing the IDs from root to unit.

    Uses pointer jumping: each iteration joins unresolved paths to their next ancestor's path, doubling their length,
    so a tree of depth d takes log2(d) iterations. If an iteration resolves no new paths, only cycles remain.
    """
    units = _get_latest_records(
        filter_valid_on(org_units, as_of).where("account_id IS NULL"),
        _UNIT_KEYS,
        "org_unit_name",
        "parent_unit_id",
    )
    paths = materialize(
        with_columns(units, path="array(org_unit_id)", above="parent_unit_id"),
        "unit-paths",
    )
    previous_resolved_count = 0
    while True:
        resolved_count, unresolved_count = paths.selectExpr(
            "count_if(above IS NULL)", "count(above)"
        ).first()
        if not unresolved_count or resolved_count == previous_resolved_count:
            return paths.where("above IS NULL").drop("above")
        previous_resolved_count = resolved_count
        ancestor_paths = select_columns(
            paths,
            "source_id",
            upper_path="path",
            upper_above="above",
            above="org_unit_id",
        )
        extended_paths = with_columns(
            paths.join(ancestor_paths, ["source_id", "above"]),
            path="concat(upper_path, path)",
            above="upper_above",
        )
        paths = materialize(
            union_all(
                [paths.where("above IS NULL"), extended_paths.select(*paths.columns)]
            ),
            "unit-paths",
        )


def get_subtree_unit_ids(
    org_units: DataFrame, unit_ids: Sequence[str], as_of: date
) -> DataFrame:
    """Return the org_unit_id of the given units and their descendants as of the given date, e.g. for an access list."""
    subtree_units = build_unit_paths(org_units, as_of).where(
        f"exists(path, unit -> {is_in('unit', unit_ids)})"
    )
    return aggregate(subtree_units, ["org_unit_id"])


def build_unit_tree(org_units: DataFrame, as_of: date) -> DataFrame:
    """Return each organization's units as of the given date, with their path, level, direct sub-units and accounts."""
    paths = build_unit_paths(org_units, as_of)
    account_rows = filter_valid_on(org_units, as_of).where("account_id IS NOT NULL")
    accounts = _get_latest_records(
        account_rows, _ACCOUNT_KEYS, "org_unit_id", "account_alias"
    )
    members = aggregate(
        union_all(
            [
                select_columns(
                    paths,
                    "source_id",
                    sub_unit="org_unit_id",
                    org_unit_id="parent_unit_id",
                ),
                select_columns(
                    accounts, *_UNIT_KEYS, account="coalesce(account_alias, account_id)"
                ),
            ]
        ),
        _UNIT_KEYS,
        sub_units="sort_array(collect_list(sub_unit))",
        accounts="sort_array(collect_list(account))",
    )
    return select_columns(
        paths.join(members, _UNIT_KEYS, "left"),
        *_UNIT_KEYS,
        "org_unit_name",
        unit_path="array_join(path, '&')",
        unit_level="size(path) - 1",
        sub_units="coalesce(sub_units, array())",
        accounts="coalesce(accounts, array())",
    )


def compute_subtree_costs(
    daily_account_costs: DataFrame, org_units: DataFrame, as_of: date
) -> DataFrame:
    """Compute each unit's monthly direct and subtree costs, using the hierarchy as of the given date."""
    costs_with_unit = with_org_unit(daily_account_costs, org_units)
    monthly_costs = aggregate(
        costs_with_unit, [*_UNIT_KEYS, "usage_month", "account_id"], cost="sum(cost)"
    )
    costs_with_path = with_columns(
        monthly_costs.join(build_unit_paths(org_units, as_of), _UNIT_KEYS, "left"),
        path=f"coalesce(path, array({literal(NO_ORG_UNIT)}))",
    )
    return aggregate(
        with_columns(costs_with_path, org_unit_id="explode(path)"),
        ["source_id", "usage_month", "org_unit_id"],
        own_cost=zero_snapped_sum("IF(org_unit_id = element_at(path, -1), cost, 0D)"),
        subtree_cost=zero_snapped_sum("cost"),
        account_count="count(DISTINCT account_id)",
    )


def by_unit_entries(rows: DataFrame, tree: DataFrame) -> DataFrame:
    """Expand each account row to its assigned `org_unit` and every ancestor in `tree` (from `build_unit_paths`).

    `entity_type`, `entity_id` and `entity_name` identify the account for its assigned unit, and the direct sub-unit
    containing the account for each ancestor. Rows whose unit is not in the tree are dropped.
    """
    exploded_paths = select_columns(
        tree, *_UNIT_KEYS, "path", "posexplode(path) AS (level, org_unit)"
    )
    unit_names = select_columns(
        tree, "source_id", sub_unit="org_unit_id", sub_unit_name="org_unit_name"
    )
    entries = select_columns(
        exploded_paths, *_UNIT_KEYS, "org_unit", sub_unit="get(path, level + 1)"
    ).join(unit_names, ["source_id", "sub_unit"], "left")
    return with_columns(
        rows.join(entries, _UNIT_KEYS),
        entity_type="IF(sub_unit IS NULL, 'account', 'organizational_unit')",
        entity_id="coalesce(sub_unit, account_id)",
        entity_name="IF(sub_unit IS NULL, coalesce(account_alias, account_id), sub_unit_name)",
    ).drop("sub_unit", "sub_unit_name")
