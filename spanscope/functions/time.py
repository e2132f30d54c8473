"""Local-time conversions for epoch values.

Span times are epoch microseconds, request times epoch milliseconds.  "Local"
means the session time zone (``spark.sql.session.timeZone``).  Every helper is a
native expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import time as _time

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Hour label of a span, such as 2024-01-01T10:00:00 (no zone, seconds always shown).
HOUR_LABEL_PATTERN = "yyyy-MM-dd'T'HH:00:00"

# The report's "last day" is 23 hours, in milliseconds.
LOOKBACK_MS = 82_800_000
HOUR_MS = 3_600_000


def resolve_as_of(as_of=None) -> int:
    """Epoch milliseconds of ``as_of``: None means now; accepts ms ints or datetimes."""
    if as_of is None:
        return int(_time.time() * 1000)
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.astimezone()
        return int(as_of.timestamp() * 1000)
    return int(as_of)


def cutoff_micros(as_of=None, lookback_ms: int = LOOKBACK_MS) -> int:
    """Start of the lookback window ending at ``as_of``, in epoch microseconds."""
    return (resolve_as_of(as_of) - lookback_ms) * 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_truncated_to_millis(us) -> Column:
    """Microseconds cut to whole milliseconds toward zero, still in microseconds."""
    us = _col(us)
    return us - us % 1000


def hour_label(us) -> Column:
    """'yyyy-MM-ddTHH:00:00' of an epoch-µs value in the session zone; null stays null.

    The µs value is first cut to milliseconds toward zero, so -1 µs labels 1970-01-01T00:00:00.
    """
    return F.date_format(F.timestamp_micros(micros_truncated_to_millis(us)), HOUR_LABEL_PATTERN)


# Spark's timestamps count microseconds in 64 bits, which reach about 290,000 years either way.
MAX_MS = 9_200_000_000_000_000


def _instant(ms) -> Column:
    """Timestamp of an epoch-ms value; null only where Spark has no timestamp for it."""
    ms = _col(ms)
    return F.when(ms.between(-MAX_MS, MAX_MS), F.timestamp_micros(ms * 1000))


def local_date(ms) -> Column:
    """Local calendar date of an epoch-ms value."""
    return F.to_date(_instant(ms))


def local_time(ms) -> Column:
    """Wall-clock date and time (timestamp_ntz) of an epoch-ms value in the session zone."""
    return _instant(ms).cast("timestamp_ntz")


def hour_start_ms(ms) -> Column:
    """Epoch ms of the start of the local hour holding ``ms``, found through wall-clock time.

    Both copies of a repeated daylight-saving hour map to the earlier one.
    """
    return F.unix_millis(F.date_trunc("HOUR", local_time(ms)).cast("timestamp"))


def clock_label(ms) -> Column:
    """'HH:mm' of an epoch-ms value in the session zone, without a date."""
    return F.date_format(_instant(ms), "HH:mm")


WALLCLOCK_PATTERN = "yyyy-MM-dd HH:mm:ss"
_WALLCLOCK_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def wallclock_to_millis(text) -> Column:
    """Epoch ms of a 'yyyy-MM-dd HH:mm:ss' wall-clock text in the session zone.

    A time in a daylight-saving gap moves forward by the gap; one in a repeated hour
    takes the earlier offset.  Text of any other form gives null.
    """
    text = _col(text)
    return F.when(
        text.rlike(_WALLCLOCK_SHAPE),
        F.unix_millis(F.try_to_timestamp(text, F.lit(WALLCLOCK_PATTERN))),
    )


def register_hour_label(spark: SparkSession, name: str = "hour_label") -> str:
    """Register the hour label as a SQL function of epoch microseconds and return its name.

    It is a SQL function, not a Python UDF: Spark inlines its body into each plan.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(us BIGINT) RETURNS STRING "
        f"RETURN date_format(timestamp_micros(us - us % 1000), \"{HOUR_LABEL_PATTERN}\")"
    )
    return name
