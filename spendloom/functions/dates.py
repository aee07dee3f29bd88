"""Date helpers. All dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

USAGE_MONTH = "trunc(usage_date, 'month')"
DAYS_IN_MONTH = "day(last_day(usage_date))"


def utc_day(timestamp: str) -> str:
    """Build an expression for the UTC date of a timestamp column."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(day: str, hour: str = "0") -> str:
    """Build an expression for the timestamp `hour` hours after midnight UTC on `day`."""
    return f"timestamp_seconds(unix_date({day}) * 86400L + ({hour}) * 3600L)"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return month_start(day, 1) - timedelta(days=1)
