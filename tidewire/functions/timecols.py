"""Time columns shared by the record layout, curation and reports.

Records carry two clocks: ``received_timestamp`` (epoch seconds from the
receiver's tag block, sometimes absent or garbage) and ``arrival_ts`` (when
the line reached the feed).  The record time is the receive time when it
names a real calendar instant (UTC year 1 to 9999), else the arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def receive_time_valid(received: Column) -> Column:
    return received.isNotNull() & received.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def arrival_seconds(arrival_ts: Column) -> Column:
    """Arrival time floored to whole epoch seconds."""
    return F.floor(F.unix_micros(arrival_ts) / 1_000_000).cast("long")


def event_seconds(received: Column, arrival_ts: Column) -> Column:
    """The record's event second: valid receive time, else arrival second."""
    return F.when(receive_time_valid(received), received).otherwise(arrival_seconds(arrival_ts))


def record_time(received: Column, arrival_ts: Column) -> Column:
    """The record time as a timestamp (sub-second arrival precision kept)."""
    safe = F.when(receive_time_valid(received), received)
    return F.coalesce(F.timestamp_seconds(safe), arrival_ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def partition_values(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of a timestamp."""
    return {
        "year": F.lpad(F.year(ts).cast("string"), 4, "0"),
        "month": F.lpad(F.month(ts).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        "hour": F.lpad(F.hour(ts).cast("string"), 2, "0"),
    }
