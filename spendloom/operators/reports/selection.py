"""Row selection for reports: periods, filters, exclusions and access lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spendloom.functions.dates import month_end, month_start
from spendloom.functions.sql import all_of, any_of, identifier, literal, is_in, text
from spendloom.sources.scope import Scope

WILDCARD = "*"

# Fields of the form `<prefix>:KEY` refer to a key in one of these map columns.
_SET_COLUMNS = {"tag": "tag_set", "category": "category_set"}

Access = Mapping[str, Sequence[object] | DataFrame]


@dataclass(frozen=True)
class Period:
    """A report's date range. The comparison period is `lag_days` earlier, or one month earlier by default."""

    start: date
    end: date
    lag_days: int | None = None

    @classmethod
    def last_days(cls, num_days: int, today: date) -> Period:
        return cls(today - timedelta(days=num_days - 1), today, num_days)

    @classmethod
    def month(cls, today: date, months_back: int = 0) -> Period:
        """Return a calendar month, with the end date capped at `today`."""
        start = month_start(today, -months_back)
        return cls(start, min(today, month_end(start)))

    @property
    def scope(self) -> Scope:
        return Scope(start=self.start, end=self.end)

    @property
    def scope_with_previous(self) -> Scope:
        start = (
            self.start - timedelta(days=self.lag_days)
            if self.lag_days
            else month_start(self.start, -1)
        )
        return Scope(start=start, end=self.end)

    def counterpart(self, previous_date: str) -> str:
        """Return SQL shifting a date forward one period. The mapping is one-to-one, so monthly, 31 January is null."""
        if self.lag_days:
            return f"date_add({previous_date}, {self.lag_days})"
        return f"IF(day(add_months({previous_date}, 1)) = day({previous_date}), add_months({previous_date}, 1), NULL)"


@dataclass(frozen=True)
class FieldFilter:
    """A filter on one field, which must match any of `contains` or `exactly`, and all of `contains_all`.

    Substring matching is case-insensitive and never matches null. `*` matches any value; for a tag, the key must exist.
    A field written `a|b`, such as an ID and its alias, matches if either column does.
    """

    contains: Sequence[str] = ()
    exactly: Sequence[object] = ()
    contains_all: Sequence[str] = ()

    def condition(self, field: str, is_array: bool = False) -> str:
        """Build the SQL predicate. With `is_array`, each filter value may match any element of the field."""
        is_map_field = _parse_map_field(field) is not None
        if "|" in field and not is_map_field:
            return any_of(map(self.condition, field.split("|")))
        value = "each" if is_array else field_value_expr(field)

        def match_any(predicate: str) -> str:
            return (
                f"exists({field_value_expr(field)}, each -> {predicate})"
                if is_array
                else predicate
            )

        def contains_expr(substring: str) -> str:
            if substring == WILDCARD:
                return (
                    f"{field_value_expr(field)} IS NOT NULL" if is_map_field else "true"
                )
            return match_any(f"contains(lower({value}), lower({literal(substring)}))")

        predicates = [contains_expr(substring) for substring in self.contains_all]
        if self.contains or self.exactly:
            predicates.append(
                any_of(
                    [
                        *map(contains_expr, self.contains),
                        match_any(is_in(value, self.exactly)),
                    ]
                )
            )
        return all_of(predicates)


def _parse_map_field(field: str) -> tuple[str, str] | None:
    """Parse a field into (map column, key), or return None for a plain column."""
    prefix, colon, key = field.partition(":")
    return (_SET_COLUMNS[prefix], key) if colon and prefix in _SET_COLUMNS else None


def get_field_columns(field: str) -> list[str]:
    """Return the columns that a field references."""
    map_field = _parse_map_field(field)
    return [map_field[0]] if map_field else field.split("|")


def field_value_expr(field: str) -> str:
    """Return SQL for a field: a column, `tag:KEY` for a tag or label, or `category:KEY` for an AWS cost category."""
    map_field = _parse_map_field(field)
    return (
        f"{map_field[0]}[{literal(map_field[1])}]" if map_field else identifier(field)
    )


def group_label_expr(field: str, name: str | None = None) -> str:
    """Return SQL for the field's display value, defaulting to 'No-<name>' if it is missing."""
    placeholder = literal(f"No-{name or field.split(':', 1)[-1]}")
    return f"coalesce({text(f'string({field_value_expr(field)})')}, {placeholder})"


def _is_multivalued(df: DataFrame, field: str) -> bool:
    return (
        dict(df.dtypes).get(get_field_columns(field)[0]) == "map<string,array<string>>"
    )


def group_key_expr(df: DataFrame, field: str) -> str:
    """Return SQL for the grouping key: an array if multivalued, the raw value for an ID, else `group_label_expr`."""
    dtype = dict(df.dtypes).get(field, "string")
    if _is_multivalued(df, field) or dtype.startswith("array"):
        return f"coalesce({field_value_expr(field)}, array())"
    return field_value_expr(field) if dtype == "bigint" else group_label_expr(field)


def apply_filters(
    df: DataFrame,
    filters: Mapping[str, FieldFilter] | None = None,
    exclusions: Mapping[str, FieldFilter] | None = None,
    access: Access | None = None,
) -> DataFrame:
    """Return the rows that match every filter and no exclusion, restricted by the user's access lists.

    An access list is a sequence of allowed values or, for large lists, a DataFrame containing the column.
    """

    def build_conditions(field_filters: Mapping[str, FieldFilter] | None) -> list[str]:
        return [
            field_filter.condition(field, _is_multivalued(df, field))
            for field, field_filter in (field_filters or {}).items()
        ]

    include_expr = all_of(build_conditions(filters))
    exclude_expr = any_of(build_conditions(exclusions))
    df = df.where(f"{include_expr} AND {exclude_expr} IS NOT TRUE")
    for column, allowed in (access or {}).items():
        is_dataframe = isinstance(allowed, DataFrame)
        df = (
            df.join(allowed, column, "semi")
            if is_dataframe
            else df.where(is_in(identifier(column), allowed))
        )
    return df
