"""Arithmetic on timezone-naive (`TIMESTAMP_NTZ`) timestamps.

`date_trunc`, `unix_micros` and `timestampdiff` use the session time zone and are off by an hour
near DST transitions. The expressions here apply no time zone conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    hour,
    lit,
    minute,
    pmod,
    to_date,
)

MICROS_PER_SECOND = 1_000_000
QUARTER_SECONDS = 900
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

TIME_PARTS = ("day", "hour", "minute", "quarter")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(time_col: str = "click_time") -> Column:
    """Return the microseconds since 1970-01-01 00:00:00."""
    return expr(f"(`{time_col}` - {_EPOCH}) div {_MICROSECOND}")


def micros_of_day(time_col: str = "click_time") -> Column:
    """Return the time of day in microseconds since midnight."""
    return pmod(epoch_micros(time_col), lit(DAY_SECONDS * MICROS_PER_SECOND))


def to_seconds(micros: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return micros / MICROS_PER_SECOND


def timestamp_from_date(date: dt.date, micros: int = 0) -> Column:
    """Return a timestamp literal `micros` after midnight on `date`, for range filter pushdown."""
    timestamp = dt.datetime.combine(date, dt.time()) + dt.timedelta(microseconds=micros)
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def hour_start(time_col: str = "click_time") -> Column:
    """Truncate the timestamp to the hour."""
    return _truncate_timestamp(time_col, HOUR_SECONDS).alias("hour_start")


def quarter_start(time_col: str = "click_time") -> Column:
    """Truncate the timestamp to a 15-minute boundary."""
    return _truncate_timestamp(time_col, QUARTER_SECONDS).alias("quarter_start")


def click_date(time_col: str = "click_time") -> Column:
    """Extract the calendar date from the timestamp."""
    return to_date(time_col).alias("click_date")


def with_time_parts(clicks: DataFrame, time_col: str = "click_time") -> DataFrame:
    """Add `day` (of the month), `hour`, `minute` and `quarter` (15-minute bucket, 0 to 95)."""
    return clicks.withColumns(
        {
            "day": dayofmonth(time_col),
            "hour": hour(time_col),
            "minute": minute(time_col),
            "quarter": expr(
                f"int(4 * hour(`{time_col}`) + minute(`{time_col}`) div 15)"
            ),
        }
    )


def _truncate_timestamp(time_col: str, seconds: int) -> Column:
    remainder = pmod(epoch_micros(time_col), lit(seconds * MICROS_PER_SECOND))
    return col(time_col) - expr(_MICROSECOND) * remainder
