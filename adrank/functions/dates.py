"""Date and time helpers that are independent of the system clock and session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def parse_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null for any other input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_day(date_col: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return date_col.cast("string")


def days_before(timestamp_col: str, days: int) -> Column:
    """Cast a timestamp column to a date and subtract ``days`` days."""
    return F.date_sub(F.col(timestamp_col).cast("date"), days)


def week_start(date_col: str) -> Column:
    """Truncate a date column to the Monday of its week."""
    return F.trunc(date_col, "week")


def trailing_days_window(window: WindowSpec, days: int) -> WindowSpec:
    """Set the window frame to the ``days`` calendar days before each row's ``date``."""
    return window.orderBy(F.unix_date("date")).rangeBetween(-days, -1)


def date_literal(day: date | None) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, e.g. ``date.min``."""
    return F.expr(_format_sql_dates([day])) if day else F.lit(None).cast("date")


def date_array(dates: Iterable[date]) -> Column:
    """Build a sorted array of date literals."""
    return F.expr(f"CAST(array({_format_sql_dates(dates)}) AS ARRAY<DATE>)")


def is_date_in(dates: Iterable[date | None]) -> Column:
    """Check whether the ``date`` column is in ``dates``, where ``None`` matches null dates."""
    dates = set(dates)
    literals = _format_sql_dates(dates - {None})
    predicate = F.expr(f"date IN ({literals})") if literals else F.lit(False)
    return predicate | F.col("date").isNull() if None in dates else predicate


def time_slot(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a TIMESTAMP_NTZ value."""
    return F.expr(f"bigint({timestamp_col} - {_YEAR_ONE}) DIV {bucket_seconds}")


def to_event_time(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to the TIMESTAMP type required by watermarks.

    A watermark starts at the Unix epoch and drops earlier events, so timestamps are shifted to map
    0001-01-01 to the epoch. The time of day is preserved.
    """
    return F.expr(
        f"timestamp_seconds(CAST({timestamp_col} - {_YEAR_ONE} AS DECIMAL(19, 6)))"
    )


def from_event_time(event_time_col: str) -> Column:
    """Convert the output of :func:`to_event_time` back to the original TIMESTAMP_NTZ."""
    micros = f"CAST(unix_micros({event_time_col}) AS DECIMAL(19, 0))"
    return F.expr(f"{_YEAR_ONE} + make_dt_interval(0, 0, 0, {micros} * 0.000001)")


def get_data_date(run_date: date) -> date:
    """Return the event date that a run processes, which is the day before ``run_date``."""
    return run_date - timedelta(days=1)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def _format_sql_dates(dates: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
