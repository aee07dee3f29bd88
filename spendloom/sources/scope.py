"""Source and date range filters that define what a job processes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from spendloom.functions.dates import utc_midnight, month_end, month_start
from spendloom.functions.sql import all_of, any_of, literal, is_in

# (source ID, start date, end date), with both dates inclusive.
SourceDateRange = tuple[int, date, date]


@dataclass(frozen=True)
class Scope:
    """Source IDs and an inclusive range of usage dates. Unset fields apply no filter.

    If `parts` is set, a row must also match at least one part, which allows per-source date ranges.
    """

    source_ids: Sequence[int] | None = None
    start: date | None = None
    end: date | None = None
    parts: tuple[Scope, ...] = ()

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def of_spans(cls, date_ranges: Iterable[SourceDateRange]) -> Scope:
        """Build a scope that covers exactly the given date ranges for each source."""
        sources_by_range = defaultdict(set)
        for source_id, start, end in date_ranges:
            sources_by_range[start, end].add(source_id)
        if not sources_by_range:
            return cls([])
        parts = tuple(
            cls(sorted(ids), start, end)
            for (start, end), ids in sorted(sources_by_range.items())
        )
        return cls(
            sorted(set().union(*sources_by_range.values())),
            parts[0].start,
            max(part.end for part in parts),
            parts,
        )

    def all_sources(self) -> Scope:
        return replace(
            self,
            source_ids=None,
            parts=tuple(part.all_sources() for part in self.parts),
        )

    def all_days(self) -> Scope:
        return Scope(self.source_ids)

    def whole_months(self) -> Scope:
        parts = tuple(part.whole_months() for part in self.parts)
        return Scope(
            self.source_ids,
            self.start and month_start(self.start),
            self.end and month_end(self.end),
            parts,
        )

    def _in_a_part(self, build_predicate: Callable[[Scope], str]) -> list[str]:
        return [any_of(map(build_predicate, self.parts))] if self.parts else []

    def covers_source(self, column: str = "source_id") -> str:
        return "true" if self.source_ids is None else is_in(column, self.source_ids)

    def covers_time(self, column: str) -> str:
        """Build a timestamp range predicate that can be pushed down to Parquet."""
        lower = (
            [f"{column} >= {literal(utc_midnight(self.start))}"] if self.start else []
        )
        upper = (
            [f"{column} < {literal(utc_midnight(self.end + timedelta(days=1)))}"]
            if self.end
            else []
        )
        return all_of(lower + upper)

    def covers_lines(self, timestamp_col: str) -> str:
        """Build a predicate for a line table with the given timestamp column."""
        predicates = [self.covers_source(), self.covers_time(timestamp_col)]
        return all_of(
            predicates + self._in_a_part(lambda part: part.covers_lines(timestamp_col))
        )

    def meets(self, start_col: str, end_col: str) -> str:
        """Build a predicate that checks whether the range between two date columns overlaps the scope's range."""
        return all_of(
            [
                Scope(start=self.start).covers_day(end_col),
                Scope(end=self.end).covers_day(start_col),
            ]
        )

    def covers_day(self, column: str = "usage_date") -> str:
        lower = [f"{column} >= {literal(self.start)}"] if self.start else []
        upper = [f"{column} <= {literal(self.end)}"] if self.end else []
        return all_of(lower + upper)

    def covers_months(
        self, month: str = "usage_month", source: str = "source_id"
    ) -> str:
        """Build a monthly table predicate for the scope's sources and the months that overlap its date range."""
        predicates = [self.covers_source(source), self.whole_months().covers_day(month)]
        return all_of(
            predicates + self._in_a_part(lambda part: part.covers_months(month, source))
        )

    def covers(self, source: str = "source_id") -> str:
        """Build a predicate for a stored daily table that also prunes its month partitions."""
        predicates = [self.covers_months(source=source), self.covers_day()]
        return all_of(
            predicates
            + self._in_a_part(
                lambda part: f"{part.covers_source(source)} AND {part.covers_day()}"
            )
        )

    def covers_table(self, columns: Sequence[str]) -> str:
        """Build the predicate for a stored daily or monthly table. Attributed spend is filtered by cloud source."""
        source_col = "source_id" if "source_id" in columns else "cloud_source_id"
        return (
            self.covers(source_col)
            if "usage_date" in columns
            else self.covers_months(source=source_col)
        )


FULL_SCOPE = Scope()
