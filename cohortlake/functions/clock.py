"""Arithmetic on TIMESTAMP_NTZ values that represent UTC.

`date_format`, `date_trunc` and `timestampdiff` convert these values through the session time zone
and shift those that fall into a daylight-saving gap, so they are avoided here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    convert_timezone,
    dayofmonth,
    expr,
    floor,
    format_string,
    hour,
    lit,
    minute,
    monthname,
    second,
    timestamp_add,
    unix_micros,
)

REFRESH_INTERVAL_SECONDS = 15 * 60


def epoch() -> Column:
    """Return the Unix epoch as a TIMESTAMP_NTZ literal."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def count_refresh_boundaries(start: Column, end: Column) -> Column:
    """Count the 15-minute boundaries strictly between `start` and a later `end`."""
    start_boundary = floor(seconds_between(epoch(), start) / REFRESH_INTERVAL_SECONDS)
    end_boundary = ceil(seconds_between(epoch(), end) / REFRESH_INTERVAL_SECONDS)
    return (end_boundary - start_boundary - 1).cast("bigint")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch())


def format_local_time(utc_time: Column, zone: str) -> Column:
    """Show a UTC time in `zone`, like 'Jan-03 19:45:00'."""
    local_time = convert_timezone(lit("UTC"), lit(zone), utc_time)
    extractors = (monthname, dayofmonth, hour, minute, second)
    return format_string(
        "%s-%02d %02d:%02d:%02d", *(extract(local_time) for extract in extractors)
    )
