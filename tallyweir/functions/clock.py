"""Record timestamp helpers. Times are whole Unix epoch milliseconds; days and hours are in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_millis, unix_millis

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.columns import ColumnOrName

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def millis(duration: timedelta) -> int:
    """Convert a non-negative duration to whole milliseconds."""
    if duration < timedelta(0):
        raise ValueError(f"a duration cannot be negative: {duration}")
    return duration // timedelta(milliseconds=1)


def truncate_to_millis(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the millisecond precision that records use."""
    return timestamp_millis(unix_millis(timestamp))


def interval_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the number of whole intervals of ``duration`` between the epoch and ``timestamp``."""
    return floor_div(unix_millis(timestamp), millis(duration))


def interval_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned interval containing ``timestamp``."""
    return timestamp_millis(interval_index(timestamp, duration) * millis(duration))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(interval_index(timestamp, DAY).cast("int"))
