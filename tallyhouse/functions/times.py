"""Date and time arithmetic on timezone-naive timestamps.

``date_format``, ``date_trunc`` and ``timestamp_diff`` convert a TIMESTAMP_NTZ to the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid time zone conversion.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    lit,
    substring_index,
    trunc,
    weekday,
)

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. Used as a job's default run timestamp."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def week_of(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def weeks_between(week_start: Column, end_date: Column) -> Column:
    """Return the number of whole weeks from a Monday to a later date."""
    return (datediff(end_date, week_start) / 7).cast("int")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month. Cheaper to group by than a formatted string."""
    return trunc(day_of(timestamp_col), "month")


def month_label(month_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring_index(col(month_col).cast("string"), "-", 2)


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(time_literal(datetime(1970, 1, 1)), timestamp)


def from_epoch_millis(millis: Column) -> Column:
    return time_literal(datetime(1970, 1, 1)) + millis * expr("INTERVAL '0.001' SECOND")
