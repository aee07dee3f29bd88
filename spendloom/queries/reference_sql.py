"""DuckDB reference implementations of the queries, written for readability and used in tests.

Each `.sql` file in the query packages contains a single SELECT. It can read the input tables and reference
other `.sql` files by name as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return name in _load_statements()


def build_reference_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    statements, ctes = _load_statements(), {}

    def add_cte(relation: str) -> None:
        if relation in statements and relation not in ctes:
            for dependency in _RELATION_PATTERN.findall(statements[relation]):
                add_cte(dependency)
            ctes[relation] = f"{relation} AS MATERIALIZED (\n{statements[relation]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
