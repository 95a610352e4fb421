"""Helpers for dates and timezone-naive timestamps, independent of the session and system time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Used as the default load timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_timestamp(timestamp: datetime) -> str:
    """Format a naive timestamp as a fixed-width string that sorts chronologically."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"stamps are wall-clock times without a zone, not {timestamp}")
    return timestamp.isoformat(sep=" ", timespec="microseconds")


def stamp(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would interpret the datetime in the system time zone."""
    return F.lit(format_timestamp(timestamp)).cast("timestamp_ntz")


def epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timezone-naive timestamp to exact seconds since the Unix epoch."""
    return (F.col(timestamp_col) - stamp(datetime(1970, 1, 1))).cast("decimal(18,6)")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
