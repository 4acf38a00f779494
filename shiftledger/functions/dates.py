"""Date, timestamp and period helpers. Period bounds are inclusive."""

from calendar import monthrange
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc


def overlap_sql(start: str, end: str, other_start: str, other_end: str) -> str:
    """Return a SQL predicate that is true if two periods overlap, and false if any date is null."""
    return f"coalesce({start} <= {other_end} AND {other_start} <= {end}, false)"


def month_start(date_col: str) -> Column:
    """Truncate a date to the first of its month. A cheaper grouping key than `year_month`."""
    return trunc(date_col, "month")


def year_month(date_col: str) -> Column:
    """Format a date as yyyy-MM, aliased as `year_month`."""
    return date_format(date_col, "yyyy-MM").alias("year_month")


def day_bitmap_agg(date_col: str) -> Column:
    """Aggregate dates into a bitmap with one bit per day of the month. Merge bitmaps with `bit_or`."""
    return expr(f"bit_or(shiftleft(1L, day({date_col})))")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC literal truncated to seconds, regardless of the system or session time zone."""
    utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return expr(f"TIMESTAMP_NTZ '{utc.isoformat(' ', 'seconds')}'")


def get_month_bounds(month: str) -> tuple[date, date]:
    """Return the first and last day of a month given as yyyy-MM."""
    first_day = date.fromisoformat(f"{month}-01")
    return first_day, first_day.replace(
        day=monthrange(first_day.year, first_day.month)[1]
    )


def get_lookback_period(as_of: date, days: int) -> tuple[date, date]:
    """Return the bounds of the `days`-day period that ends the day before `as_of`."""
    return as_of - timedelta(days=days), as_of - timedelta(days=1)
