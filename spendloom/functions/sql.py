"""SQL expression builders for literals and the value conventions shared by all tables.

Expressions are SQL strings: Spark parses a whole expression in one call, whereas every `Column` operator
is a round trip to the JVM. Values from data or from callers are always escaped with `literal`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

EPSILON = 1e-9
GIB = 2**30

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "\0": "\\u0000"})


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value!r}')"
        case datetime():
            timestamp = value if value.tzinfo else value.replace(tzinfo=UTC)
            return f"TIMESTAMP '{timestamp.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark applies ${...} variable substitution before parsing, even inside quotes.
            return "'" + value.translate(_ESCAPES).replace("${", "\\u0024{") + "'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[object]) -> str:
    """Build an array literal from Python values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(column: str, values: Iterable[object]) -> str:
    """Build an IN predicate from Python values, or false if there are none."""
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def contains_any(column: str, substrings: Iterable[str]) -> str:
    """Check whether the column contains any of the substrings (case-sensitive)."""
    return any_of(
        f"contains({column}, {literal(substring)})" for substring in substrings
    )


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def switch(
    column: str, expressions: Mapping[object, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that maps column values to SQL expressions."""
    return case_when(
        ((f"{column} = {literal(key)}", sql) for key, sql in expressions.items()),
        otherwise,
    )


def lookup(
    column: str, mapping: Mapping[object, object], otherwise: object = None
) -> str:
    """Build a CASE expression that maps column values to constants."""
    return switch(
        column,
        {key: literal(value) for key, value in mapping.items()},
        literal(otherwise),
    )


def matches(column: str, pattern: str) -> str:
    """Check whether the regular expression matches the entire string."""
    anchored = literal(rf"\A(?:{pattern})\z")
    return f"({column} RLIKE {anchored})"


def stack(rows: Iterable[Iterable[object]], columns: str) -> str:
    """Build a `stack` generator that expands each input row into the given rows of expressions."""
    row_exprs = [", ".join(map(str, row)) for row in rows]
    return f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({columns})"


def bind(value: str, name: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def text(column: str) -> str:
    """Convert empty strings to null."""
    return f"IF({column} = '', NULL, {column})"


def first_non_empty(*columns: str) -> str:
    """Return the first column value that is neither null nor empty."""
    return f"coalesce({', '.join(map(text, columns))})"


def zero_if_null(column: str) -> str:
    """Replace null with 0."""
    return f"coalesce({column}, 0D)"


def parse_unsigned_int(column: str) -> str:
    """Parse a digits-only string as an integer, returning null for any other input."""
    return f"IF({matches(column, '[0-9]+')}, try_cast({column} AS int), NULL)"


def snap_to_zero(value: str, tolerance: float = EPSILON) -> str:
    """Replace values within `tolerance` of zero with 0, removing floating-point error left by offsetting amounts."""
    return f"IF(abs({value}) <= {tolerance}, 0D, {value})"


def zero_snapped_sum(value: str) -> str:
    """Build a `sum` aggregate that snaps near-zero totals to exactly 0."""
    return snap_to_zero(f"sum({value})")


def round_half_up(value: str) -> str:
    """Round half up to a whole number, pre-rounding so that floating-point error does not affect ties."""
    return f"round(round({value}, 9))"


def max_at_latest_time(value: str, timestamp: str) -> str:
    """Build an aggregate for the maximum value among the rows with the latest timestamp."""
    return f"max(named_struct('time', {timestamp}, 'value', {value})).value"
