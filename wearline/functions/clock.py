"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which shifts them around
daylight saving transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def time_bucket_start(timestamp: Column, minutes: int = 60) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket. ``minutes`` must divide a day evenly."""
    day_start = timestamp.cast("date").cast("timestamp_ntz")
    minute_of_day = (timestamp - day_start).cast("interval minute").cast("int")
    return day_start + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (end - start).cast("decimal(20,6)").cast("double") / 60
