"""Column expressions for event times, time buckets and UTC dates.

All calculations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cambista.functions.columns import ColumnOrName, as_column

Duration = str | timedelta

# 10000-01-01T00:00:00Z. Payload times at or after this are invalid, e.g. epoch milliseconds.
END_OF_TIME_MICROS = 253_402_300_800_000_000


def micros(duration: Duration) -> int:
    """Convert a duration such as ``"5 minutes"`` to microseconds."""
    return pd.Timedelta(duration) // pd.Timedelta(microseconds=1)


def interval(duration: Duration) -> Column:
    """Convert a duration to a fixed-length interval for exact timestamp arithmetic."""
    return F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {micros(duration) / 1e6:.6f})")


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    value, divisor = as_column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def event_time(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds; null outside 1970-9999."""
    epoch_micros = as_column(epoch_seconds) * 1e6
    is_in_range = (epoch_micros > -1) & (epoch_micros < float(END_OF_TIME_MICROS))
    return F.timestamp_micros(F.when(is_in_range, epoch_micros).cast("long"))


def epoch_seconds(time: ColumnOrName) -> Column:
    """Convert a timestamp to fractional epoch seconds, the format used in messages."""
    return F.unix_micros(time) / 1e6


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def bucket_index(time: ColumnOrName, width: Duration) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the epoch."""
    return floor_div(F.unix_micros(time), micros(width))


def bucket_start(index: ColumnOrName, width: Duration) -> Column:
    """Return the start timestamp of a bucket, given its `bucket_index`."""
    return F.timestamp_micros(as_column(index) * micros(width))


def time_bucket(time: ColumnOrName, width: Duration = "1 minute") -> Column:
    """Truncate `time` to the start of its UTC-aligned bucket."""
    return bucket_start(bucket_index(time, width), width)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_index(time, "1 day").cast("int"))


def utc_week(time: ColumnOrName) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    epoch_day = bucket_index(time, "1 day")
    days_since_monday = F.pmod(epoch_day + 3, F.lit(7))
    return F.date_from_unix_date((epoch_day - days_since_monday).cast("int"))


def within_age(
    fact_time: ColumnOrName, quote_time: ColumnOrName, max_age: Duration = "1 hour"
) -> Column:
    """Check that `quote_time` is at or before `fact_time`, by no more than `max_age`."""
    return micros_between(quote_time, fact_time).between(0, micros(max_age))
