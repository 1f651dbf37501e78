"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's ``unix_millis`` and ``date_trunc`` depend on the session time zone. These expressions
use interval arithmetic instead, so they return the same results in every time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.functions.binding import bind

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The bounds are the first millisecond of year 1 and the last millisecond of year 9999.
FROM_EPOCH_MILLIS = f"""
    millis -> CASE WHEN millis >= -62135596800000 AND millis <= 253402300799999
                   THEN {_EPOCH} + INTERVAL '0.001' SECOND * millis END"""


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert ``timestamp`` to epoch milliseconds, rounding down."""
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(19,6)")
    return F.floor(seconds * 1000).cast("bigint")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return bind(millis, FROM_EPOCH_MILLIS)


def start_of_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 HOUR"
    ) * F.hour(timestamp)


def load_timestamp(load_time: datetime | None = None) -> Column:
    """Return ``load_time`` as a timestamp literal for all tables in a load to share.

    Defaults to the current time. Naive datetimes are treated as UTC.
    """
    timestamp = load_time or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
