"""Arithmetic and formatting for timestamps without a time zone (`timestamp_ntz`).

Spark's `date_format`, `date_trunc` and `timestampdiff` first convert these values to the session time zone,
which shifts them by an hour if they fall in a DST gap. These helpers do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.functions.columns import ColumnOrName, to_column

EPOCH = datetime(1970, 1, 1)


def get_load_timestamp(timestamp: datetime | None = None) -> datetime:
    """Return the load timestamp for a job's rows as a naive UTC datetime, defaulting to the current time."""
    timestamp = timestamp or datetime.now(UTC)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(value: date | None) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (to_column(end) - to_column(start)).cast("decimal(18,6)")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.call_function(
        "div", to_column(end) - to_column(start), F.expr("INTERVAL 1 MICROSECOND")
    )


def format_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Seconds since 1970 without trailing fractional zeros, such as `1684404000` or `1684404000.5`."""
    seconds_str = seconds_between(timestamp_literal(EPOCH), timestamp).cast("string")
    return F.rtrim(F.rtrim(seconds_str, F.lit("0")), F.lit("."))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss.SSSSSS`, so the year 2999 does not overflow in clients such as pandas."""
    timestamp_str = to_column(timestamp).cast("string")
    return F.when(
        timestamp_str.contains("."), F.rpad(timestamp_str, 26, "0")
    ).otherwise(F.concat(timestamp_str, F.lit(".000000")))


def time_bucket_index(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counted from the Unix epoch."""
    epoch_micros = micros_between(timestamp_literal(EPOCH), timestamp)
    width_micros = F.lit(to_microseconds(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return timestamp_literal(EPOCH) + F.lit(width) * to_column(bucket_index)
