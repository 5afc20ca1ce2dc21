"""Date and time arithmetic on TIMESTAMP_NTZ values, which are interpreted as UTC.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert TIMESTAMP_NTZ values through the
session time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    substring_index,
    timestamp_add,
    to_date,
    trunc,
    when,
)

DatetimeLike = str | date | datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_MILLIS = 9 * 10**15


def to_utc_datetime(moment: DatetimeLike) -> datetime:
    """Convert an ISO string, a date (at midnight) or a datetime to a naive UTC datetime."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_ntz_literal(moment: DatetimeLike) -> Column:
    """Return `moment` as a TIMESTAMP_NTZ literal. `F.lit` would interpret a datetime in the system time zone."""
    return lit(to_utc_datetime(moment).isoformat()).cast("timestamp_ntz")


def in_window(
    column: str, start: DatetimeLike | None, end: DatetimeLike | None
) -> Column:
    """Build a `start <= column < end` filter that supports Parquet predicate pushdown. None means unbounded."""
    condition = col(column).isNotNull()
    if start is not None:
        condition &= col(column) >= timestamp_ntz_literal(start)
    if end is not None:
        condition &= col(column) < timestamp_ntz_literal(end)
    return condition


def in_calendar_period(
    column: str, year: int | None = None, month: int | None = None
) -> Column:
    """Build a filter for a year or one month of a year. If only `month` is given, match that month in every year."""
    if year is None:
        return col(column).isNotNull() if month is None else F.month(column) == month
    if month is None:
        return in_window(column, date(year, 1, 1), date(year + 1, 1, 1))
    return in_window(
        column, date(year, month, 1), date(year + month // 12, month % 12 + 1, 1)
    )


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month containing `moment`."""
    return trunc(to_date(moment), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("bigint")


def to_epoch_millis(moment: Column) -> Column:
    """Convert a timestamp to milliseconds since the Unix epoch, rounded down."""
    return floor((moment - expr(_EPOCH)).cast("decimal(20,6)") * 1000).cast("bigint")


def valid_epoch_millis(millis: Column) -> Column:
    """Return `millis`, or null if it is outside the timestamp range, so that one bad message cannot fail a stream."""
    return when(millis.between(-_MAX_MILLIS, _MAX_MILLIS), millis)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if out of range."""
    return timestamp_add("MILLISECOND", valid_epoch_millis(millis), expr(_EPOCH))


def count_minute_boundaries(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and the reverse is -1."""
    origin = expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return floor(seconds_between(origin, end) / 60) - floor(
        seconds_between(origin, start) / 60
    )


def format_time(moment: Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', truncating fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)
