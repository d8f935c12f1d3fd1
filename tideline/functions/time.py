"""Conversions between epoch numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_utc_millis(millis: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format epoch milliseconds in UTC whatever the session time zone is.

    A time beyond what a timestamp can hold is given as its number.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    text = F.date_format(F.timestamp_add("MILLISECOND", millis, epoch), pattern)
    limit = 2**63 // 1000 - 1
    return F.when(millis.between(-limit, limit), text).otherwise(millis.cast("string"))


#: Seconds from the epoch that a timestamp can hold, with room for the windows around it.
LATEST_SECOND = 9_200_000_000_000


def has_time(seconds: str) -> Column:
    """Whether epoch seconds are there and can be a timestamp.

    A log may hold any 64-bit number, such as a time in microseconds.  Jobs that
    need times leave such rows out, like rows without a time.
    """
    return F.coalesce(F.col(seconds).between(-LATEST_SECOND, LATEST_SECOND), F.lit(False))
