"""UTC date and time helpers that do not depend on the session time zone."""

import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period containing a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as a UTC hour or day."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return date_format(date_col, "yyyy-MM")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return month_label(utc_date(timestamp))


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def in_utc_days(timestamp_col: str, days: Iterable[date]) -> Column:
    """Match timestamps on any of the given UTC days, using ranges to allow predicate pushdown."""
    day_starts = {int(utc_midnight(day).timestamp()) for day in days}
    boundaries = sorted(day_starts ^ {start + SECONDS_PER_DAY for start in day_starts})
    predicates = [
        f"`{timestamp_col}` >= timestamp_seconds({start}) AND `{timestamp_col}` < timestamp_seconds({end})"
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return expr(" OR ".join(predicates) or "false")


def in_month(timestamp_col: str, month: str) -> Column:
    """Match timestamps in the UTC month YYYY-MM, using a range to allow predicate pushdown."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"a month is written YYYY-MM, got {month!r}")
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)
