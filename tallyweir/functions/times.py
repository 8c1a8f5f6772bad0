"""Date arithmetic on timestamps without a time zone.

Spark's formatting and difference functions convert these timestamps to the session time zone,
which shifts values in a daylight-saving gap. These helpers use dates and intervals instead.
"""

import calendar
import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, format_string, lit

from tallyweir.schema import TIMESTAMP_TYPE

EPOCH = datetime(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a literal column, keeping its local time and dropping its time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast(TIMESTAMP_TYPE)


def month_label(timestamp_col: str = "posted_at") -> Column:
    """Format a timestamp column as `yyyy-MM`, e.g. `2025-08`."""
    return expr(f"substring(string(date({timestamp_col})), 1, 7)")


def month_number(timestamp_col: str = "posted_at") -> Column:
    """Return a timestamp's month as an integer index, where consecutive months differ by one."""
    return expr(f"year({timestamp_col}) * 12 + month({timestamp_col}) - 1")


def month_number_to_label(month_index: Column) -> Column:
    """Convert a `month_number` index to a `yyyy-MM` label."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def epoch_days(timestamp_col: str = "posted_at") -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return expr(f"unix_date(date({timestamp_col}))")


def epoch_micros(timestamp_col: str = "posted_at") -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    return expr(
        f"({timestamp_col} - timestamp_ntz'{EPOCH}') div INTERVAL 1 MICROSECOND"
    )


def format_month(timestamp: datetime) -> str:
    """Format a datetime as `yyyy-MM`."""
    return f"{timestamp.year:04d}-{timestamp.month:02d}"


def shift_months(timestamp: datetime, months: int) -> datetime:
    """Add `months` to a datetime, clamping the day to the end of the target month."""
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return timestamp.replace(
        year=year, month=month_index + 1, day=min(timestamp.day, last_day)
    )


def get_month_bounds(month: str) -> tuple[datetime, datetime]:
    """Return a month's start and exclusive end. Raises `ValueError` unless given `yyyy-MM`."""
    if not re.fullmatch(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"Expected a month such as 2025-08, got {month!r}")
    start = datetime.fromisoformat(f"{month}-01")
    return start, shift_months(start, 1)


def month_label_to_number(month: str) -> int:
    """Convert a `yyyy-MM` label to its `month_number` index."""
    start, _ = get_month_bounds(month)
    return start.year * 12 + start.month - 1
