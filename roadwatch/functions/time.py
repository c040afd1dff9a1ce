"""Event-time column functions: batch buckets and output stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import BATCH_INTERVAL_S


def bucket_ms(ts_ms: Column | str, interval_s: int = BATCH_INTERVAL_S) -> Column:
    """Epoch milliseconds floored to a multiple of the batch interval."""
    ts = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    step = F.lit(int(interval_s) * 1000)
    return ts - F.pmod(ts, step)


def bucket_ts(ts_ms: Column | str, interval_s: int = BATCH_INTERVAL_S) -> Column:
    """Start of the batch bucket holding an epoch-millisecond instant, as a timestamp."""
    return F.timestamp_millis(bucket_ms(ts_ms, interval_s))


def with_batch_time(
    df: DataFrame,
    interval_s: int = BATCH_INTERVAL_S,
    ts_col: str = "ts_ms",
    out: str = "batch_ts",
) -> DataFrame:
    """Add the start of each reading's batch bucket (event time, epoch aligned)."""
    return df.withColumn(out, bucket_ts(ts_col, interval_s))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC as ``yyyy-MM-dd``, whatever the session zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def stamp(df: DataFrame, ts: str = "batch_ts", clock: str = "event") -> DataFrame:
    """Add the output stamp ``timestamp`` and its day ``recorddate``.

    ``clock="event"`` stamps with the given event-time column; ``clock="processing"``
    stamps with the time the query runs, as a live wall-clock deployment would.
    """
    if clock == "event":
        t = F.col(ts)
    elif clock == "processing":
        t = F.current_timestamp()
    else:
        raise ValueError(f"clock must be 'event' or 'processing', not {clock!r}")
    return df.withColumn("timestamp", t).withColumn("recorddate", utc_day(F.col("timestamp")))
