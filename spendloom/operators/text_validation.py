"""Validate and sanitize the user-controlled names in cluster reports, which end up in web pages and queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spendloom.functions.frames import (
    aggregate,
    with_columns,
    with_columns_evaluated_once,
    select_columns,
    union_all,
)
from spendloom.functions.sql import literal, stack

# Columns to validate, grouped by maximum length in characters.
_COLUMNS_BY_LIMIT = {
    253: [
        "namespace",
        "pod",
        "node",
        "persistentvolumeclaim",
        "persistentvolume",
        "storageclass",
        "vm_name",
    ],
    512: ["resource_id", "csi_volume_handle"],
    256: ["gpu_model_name"],
    128: ["node_role", "vm_instance_type", "vm_os", "gpu_uuid", "gpu_vendor_name"],
}
LENGTH_LIMITS = {
    column: limit for limit, columns in _COLUMNS_BY_LIMIT.items() for column in columns
}


def _build_clause_pattern(opening: str, closing: str) -> str:
    r"""Build a linear-time equivalent of `opening\s+.+\s+closing`, trying only a line's first and last `opening`."""
    start = rf"(?:(?m:^)(?>.*?{opening}(?=\s))|{opening}(?=[^\S\n]*+\n))"
    return rf"{start}\s++.*?(?<=\S)\s++{closing}|{opening}\s\n*+[^\S\n]\s++{closing}"


# SQL injection patterns, followed by XSS patterns, all matched case-insensitively. Patterns with an unbounded wildcard
# in the middle are tried only from the earliest possible start, which keeps matching time linear for any input.
SUSPICIOUS_PATTERNS = (
    r"""['"]\s*(OR|AND|UNION|SELECT|INSERT|UPDATE|DELETE|DROP|;|--)""",
    r"UNION\s+(ALL\s+)?SELECT",
    _build_clause_pattern("SELECT", "FROM"),
    r"INSERT\s+INTO",
    _build_clause_pattern("UPDATE", "SET"),
    r"DELETE\s+FROM",
    r"DROP\s+(TABLE|DATABASE|INDEX)",
    r";\s*(SELECT|INSERT|UPDATE|DELETE|DROP)",
    r"(--|#)\s*$",
    r"(?m:^)(?>.*?/\*).*\*/",
    r"(?<![^>])(?>[^>]*?<(script|iframe|object|embed))[^>]*+>",
    r"</script>",
    r"javascript:",
    r"(?<!\w)(?>\w*?on)\w++\s*+=",
    r"(?<![^>])(?>[^>]*?<svg)[^>]*onload",
    r"data:\s*text/html",
    r"expression\s*\(",
)

_REPLACEMENTS = {
    "\0": "",
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#x27;",
}


def _sanitize_expr(value: str) -> str:
    for character, replacement in _REPLACEMENTS.items():
        value = f"replace({value}, {literal(character)}, {literal(replacement)})"
    return value


def _get_checked_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column in LENGTH_LIMITS]


def sanitize(df: DataFrame) -> DataFrame:
    """Strip NUL characters and escape HTML special characters in the checked columns. No rows are dropped."""
    return with_columns(
        df, **{column: _sanitize_expr(column) for column in _get_checked_columns(df)}
    )


def find_text_issues(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the values that are suspicious, too long or changed by sanitizing, deduplicated before validation."""

    def unpivot_checked_columns(table_name: str, df: DataFrame) -> DataFrame:
        columns = _get_checked_columns(df)
        combinations = aggregate(df, columns, row_count="count(*)")
        stack_rows = (
            (literal(column), LENGTH_LIMITS[column], column) for column in columns
        )
        stack_expr = stack(stack_rows, "column_name, max_length, raw_value")
        return select_columns(
            combinations, "row_count", stack_expr, table_name=literal(table_name)
        )

    distinct_values = aggregate(
        union_all(
            unpivot_checked_columns(table_name, df) for table_name, df in tables.items()
        ).where("raw_value IS NOT NULL"),
        ["table_name", "column_name", "max_length", "raw_value"],
        row_count="sum(row_count)",
    )
    checked_values = with_columns_evaluated_once(
        distinct_values,
        suspicious=f"raw_value RLIKE {literal('(?id)' + '|'.join(SUSPICIOUS_PATTERNS))}",
        too_long="length(raw_value) > max_length",
        sanitized=_sanitize_expr("raw_value"),
    )
    issues = checked_values.where("suspicious OR too_long OR sanitized <> raw_value")
    return select_columns(
        issues,
        "table_name",
        "column_name",
        "raw_value",
        "suspicious",
        "too_long",
        "sanitized",
        "row_count",
    )
