"""Project (namespace) classification, and pseudo-projects for unallocated and unattributed costs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from spendloom.functions.frames import aggregate, select_columns, collect_sorted_set
from spendloom.functions.sql import any_of, case_when, literal, is_in, text

PLATFORM_UNALLOCATED = "Platform unallocated"
WORKER_UNALLOCATED = "Worker unallocated"
GPU_UNALLOCATED = "GPU unallocated"
STORAGE_UNATTRIBUTED = "Storage unattributed"
NETWORK_UNATTRIBUTED = "Network unattributed"


class CostGroupRule(NamedTuple):
    """Assigns a cost group to projects whose full name matches `pattern`, where % is the only wildcard."""

    pattern: str
    cost_group: str
    is_default: bool = False

    @property
    def condition(self) -> str:
        escaped_pattern = self.pattern.replace("\\", "\\\\").replace("_", "\\_")
        return f"namespace LIKE {literal(escaped_pattern)}"


# The system namespaces, in which the platform itself runs.
PLATFORM_GROUP = "Platform"
PLATFORM_RULES = tuple(
    CostGroupRule(pattern, PLATFORM_GROUP, True)
    for pattern in ("platform-%", "kube-%", "platform")
)

IS_SYSTEM = any_of(rule.condition for rule in PLATFORM_RULES)

CLASSIFICATION = case_when(
    [
        (IS_SYSTEM, "'default'"),
        (
            is_in(
                "namespace", [PLATFORM_UNALLOCATED, WORKER_UNALLOCATED, GPU_UNALLOCATED]
            ),
            "'unallocated'",
        ),
        (
            is_in("namespace", [STORAGE_UNATTRIBUTED, NETWORK_UNATTRIBUTED]),
            "'unattributed'",
        ),
    ],
    "'project'",
)


def cost_group(user_rules: Sequence[CostGroupRule] = ()) -> str:
    """Return a SQL expression for the cost group of the first matching rule. Platform rules precede user rules."""
    return case_when(
        (rule.condition, literal(rule.cost_group))
        for rule in (*PLATFORM_RULES, *user_rules)
    )


def cost_groups(
    pod_usage: DataFrame, cost_sources: DataFrame, user_rules: Sequence[CostGroupRule]
) -> DataFrame:
    """Return each project with its cost group and the names of the clusters it runs in."""
    projects = aggregate(pod_usage.where("namespace <> ''"), ["source_id", "namespace"])
    project_clusters = projects.join(
        select_columns(cost_sources, "source_id", cluster=text("source_name")),
        "source_id",
        "left",
    )
    return select_columns(
        aggregate(
            project_clusters, ["namespace"], clusters=collect_sorted_set("cluster")
        ),
        "namespace",
        cost_group=cost_group(user_rules),
        is_default=case_when(
            (rule.condition, literal(rule.is_default))
            for rule in (*PLATFORM_RULES, *user_rules)
        ),
        clusters="clusters",
    )
