"""Column expressions for timestamps without a time zone (`timestamp_ntz`).

Several built-ins (`date_format`, `date_trunc`, `timestampdiff`) convert these values through the
session time zone, which shifts timestamps that fall in a daylight saving gap. The functions in
this module are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date."""
    return _to_column(timestamp).cast("date")


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return F.trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def periods_between(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    """Return the number of whole periods from `start` to `end`, rounded down."""
    elapsed_micros = micros_between(start, end)
    period_micros = F.lit(period // MICROSECOND)
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def time_bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing `timestamp`."""
    return periods_between(timestamp_literal(EPOCH), timestamp, width)


def time_bucket_start(bucket_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of a bucket, given its index from `time_bucket_index`."""
    return timestamp_literal(EPOCH) + F.lit(width) * _to_column(bucket_index)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to `timestamp_ntz` in UTC."""
    return time_bucket_start(F.unix_micros(timestamp), MICROSECOND)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 with six fractional digits, or none if the fraction is zero."""
    text = F.replace(_to_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    padded = F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)
    return F.when(text.contains("."), padded).otherwise(text)


def parse_timestamp(text: Column, separator: str) -> Column:
    """Parse a full timestamp with up to six fractional digits; return null if invalid."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d(\.\d{{1,6}})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))
