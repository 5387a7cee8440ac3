"""Time literals and the three reporting periods.

``as_of`` replaces "now" everywhere, so every bound below is a constant that
Catalyst folds and pushes into the Parquet scan. Bounds are computed in Python
from the ``as_of`` value and passed as UTC timestamp literals; this keeps the
plan free of per-row date arithmetic.

Periods (all relative to ``as_of``):

- week:     (Monday 00:00:00 of as_of's week, as_of]; Monday 00:00:00 itself is out
- trailing: (as_of - 7 days, as_of]
- prior:    [as_of - 14 days, as_of - 7 days], both ends included
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2025-02-09 12:00:00"
PERIODS = ("week", "trailing", "prior")


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A naive UTC datetime from a string, a datetime (aware ones converted) or a date."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    for suffix in (" UTC", "Z", "+00:00", "+00"):
        if text.endswith(suffix):
            text = text[: -len(suffix)].strip()
    return dt.datetime.fromisoformat(text)


def ts_text(value: str | dt.datetime) -> str:
    """The canonical 'YYYY-MM-DD HH:MM:SS[.ffffff]' text of a UTC instant."""
    d = to_datetime(value)
    return d.isoformat(sep=" ", timespec="microseconds" if d.microsecond else "seconds")


def ts_lit(value: str | dt.datetime) -> Column:
    """A TIMESTAMP literal read in the session time zone, which is UTC."""
    return F.lit(ts_text(value)).cast("timestamp")


def week_start(as_of: str | dt.datetime) -> dt.datetime:
    """Monday 00:00:00 of the week holding ``as_of``."""
    d = to_datetime(as_of)
    monday = d.date() - dt.timedelta(days=d.weekday())
    return dt.datetime(monday.year, monday.month, monday.day)


def minus_months(value: str | dt.datetime, months: int = 1) -> dt.datetime:
    """Calendar-month subtraction keeping the time of day, with the day clamped to the month's end."""
    d = to_datetime(value)
    month_index = d.year * 12 + (d.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    day = min(d.day, calendar.monthrange(year, month)[1])
    return d.replace(year=year, month=month, day=day)


def period_bounds(period: str, as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime, bool]:
    """(low, high, low_inclusive) of a period; the high end is always included."""
    end = to_datetime(as_of)
    if period == "week":
        return week_start(end), end, False
    if period == "trailing":
        return end - dt.timedelta(days=7), end, False
    if period == "prior":
        return end - dt.timedelta(days=14), end - dt.timedelta(days=7), True
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def in_period(col: Column | str, period: str, as_of: str | dt.datetime) -> Column:
    """Predicate: the timestamp column falls in the period (NULL timestamps are out)."""
    c = F.col(col) if isinstance(col, str) else col
    low, high, low_inclusive = period_bounds(period, as_of)
    lower = c >= ts_lit(low) if low_inclusive else c > ts_lit(low)
    return lower & (c <= ts_lit(high))


def any_period(col: Column | str, as_of: str | dt.datetime, periods=PERIODS) -> Column:
    """Predicate: the timestamp falls in at least one of the periods (a single range scan)."""
    c = F.col(col) if isinstance(col, str) else col
    bounds = [period_bounds(p, as_of) for p in periods]
    low = min(b[0] for b in bounds)
    high = max(b[1] for b in bounds)
    low_inclusive = any(b[2] for b in bounds if b[0] == low)
    lower = c >= ts_lit(low) if low_inclusive else c > ts_lit(low)
    return lower & (c <= ts_lit(high))


def epoch_seconds(col: Column | str) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_seconds(c)
