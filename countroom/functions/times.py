"""Wall-clock timestamp helpers, independent of the session time zone."""

from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_extract,
)

# yyyy-MM-ddTHH:mm:ss with an optional fraction and offset. Group 1 truncates to microseconds.
_GENERATION_TIME_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}|(?!\d)))\d*(?:Z|[+-]\d\d:\d\d)?\z"


def parse_generation_time(text: Column) -> Column:
    """Parse a feed timestamp, ignoring its UTC offset; null for other formats or invalid dates."""
    return regexp_extract(text, _GENERATION_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(24,6)").cast("double")


def combine_date_time(date: Column, time_of_day: time) -> Column:
    """Combine ``date`` and ``time_of_day`` into a timestamp without a time zone."""
    return date.cast("timestamp_ntz") + make_dt_interval(
        hours=lit(time_of_day.hour),
        mins=lit(time_of_day.minute),
        secs=lit(time_of_day.second),
    )


def period_start(timestamp: Column, minutes: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + (minute_of_day - minute_of_day % minutes) * expr(
        "INTERVAL 1 MINUTE"
    )
