"""Counts of newly seen vehicles: per batch, running totals, and event-time windows.

All counts are keyed by (route, vehicle type), and null parts of a key group
together as a value of their own. Running totals are summed in two levels: within slots
one idle period long, in which a total cannot restart, and over the slots of a key. So no
window holds a key's whole history, however many readings or days the key has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import gcd
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import utc_day
from roadwatch.operators.sequences import over_gap, time_slot
from roadwatch.schema import (
    BATCH_INTERVAL_S,
    TOTAL_IDLE_S,
    WINDOW_LENGTH_S,
    WINDOW_SLIDE_S,
)

COUNT_KEYS = ("route_id", "vehicle_type")


def batch_counts(
    first: DataFrame,
    keys: Sequence[str] = COUNT_KEYS,
    ts: str = "batch_ts",
    out: str = "new_vehicles",
) -> DataFrame:
    """Number of new readings per key and batch bucket; one row per non-empty bucket."""
    return first.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias(out))


# Length of the slots of totals that never restart.
_SLOT_S = 3600


def _slots(counts: DataFrame, keys: Sequence[str], idle_s: int | None, ts: str, n: str) -> DataFrame:
    """One row per key and slot: ``_run`` numbers the run that it belongs to, ``_carried`` is the run's total before it.

    ``counts`` has the column ``_slot``.
    """
    slots = counts.groupBy(*keys, "_slot").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_buckets"), F.sum(n).alias("_n")
    )
    w = Window.partitionBy(*keys).orderBy("_slot")
    restart = F.lit(0)
    if idle_s is not None:
        restart = over_gap(F.unix_millis("_first"), F.unix_millis(F.lag("_last").over(w)), idle_s).cast("int")
    slots = slots.withColumn("_restart", restart)
    slots = slots.withColumn("_run", F.sum("_restart").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy(*keys, "_run").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return slots.withColumn("_carried", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))


def _with_slot(counts: DataFrame, idle_s: int | None, ts: str) -> DataFrame:
    return counts.withColumn("_slot", time_slot(F.unix_millis(ts), _SLOT_S if idle_s is None else idle_s))


def running_totals(
    counts: DataFrame,
    keys: Sequence[str] = COUNT_KEYS,
    idle_s: int | None = TOTAL_IDLE_S,
    ts: str = "batch_ts",
    n: str = "new_vehicles",
    out: str = "total",
) -> DataFrame:
    """Running total of ``n`` per key, restarting after ``idle_s`` without new vehicles.

    ``counts`` holds one row per (key, bucket). ``idle_s=None`` never restarts.
    The total does not reset at midnight; the day is only a label.
    """
    slotted = _with_slot(counts, idle_s, ts)
    group = [*keys, "_slot"]
    carried = _slots(slotted, keys, idle_s, ts, n).select(*(F.col(c).alias(f"_of_{c}") for c in group), "_carried")
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group))
    so_far = Window.partitionBy(*group).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = slotted.withColumn("_within", F.sum(n).over(so_far))
    return within.join(carried, same).select(*counts.columns, (F.col("_carried") + F.col("_within")).cast("long").alias(out))


def total_runs(
    counts: DataFrame,
    keys: Sequence[str] = COUNT_KEYS,
    idle_s: int | None = TOTAL_IDLE_S,
    ts: str = "batch_ts",
    n: str = "new_vehicles",
) -> DataFrame:
    """One row per run of a key's running total with its first and last bucket and final total."""
    slots = _slots(_with_slot(counts, idle_s, ts), keys, idle_s, ts, n)
    return slots.groupBy(*keys, "_run").agg(
        F.min("_first").alias("run_start"),
        F.max("_last").alias("run_end"),
        F.sum("_buckets").alias("buckets"),
        F.sum("_n").cast("long").alias("total"),
    ).drop("_run")


def window_sums(
    rows: DataFrame,
    amount: str,
    keys: Sequence[str] = COUNT_KEYS,
    length_s: int = WINDOW_LENGTH_S,
    slide_s: int = WINDOW_SLIDE_S,
    ts: str = "batch_ts",
    out: str = "count",
) -> DataFrame:
    """Sum ``amount`` per key in event-time windows ``[start, start + length)`` aligned to the epoch."""
    win = F.window(ts, f"{int(length_s)} seconds", f"{int(slide_s)} seconds")
    sums = rows.groupBy(win.alias("window"), *keys).agg(F.sum(amount).alias(out))
    return sums.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), out)


def window_counts(
    first: DataFrame,
    keys: Sequence[str] = COUNT_KEYS,
    length_s: int = WINDOW_LENGTH_S,
    slide_s: int = WINDOW_SLIDE_S,
    ts: str = "batch_ts",
    interval_s: int = BATCH_INTERVAL_S,
    out: str = "count",
) -> DataFrame:
    """Count rows per key in event-time windows ``[start, start + length)`` aligned to the epoch.

    Windows slide every ``slide_s``; equal length and slide tumble. A row falls
    in every window holding its bucket; empty windows give no row. Length and
    slide must be multiples of the batch interval. Rows are counted once, in panes that fit every
    window, and windows add their panes.
    """
    for name, v in (("length_s", length_s), ("slide_s", slide_s)):
        if v <= 0 or v % interval_s:
            raise ValueError(f"{name}={v} must be a positive multiple of {interval_s}")
    pane = F.window(ts, f"{gcd(int(length_s), int(slide_s))} seconds")
    panes = first.groupBy(*keys, pane.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    if length_s == slide_s:
        return panes.select(*keys, F.col("_pane.start").alias("window_start"), F.col("_pane.end").alias("window_end"), F.col("_n").alias(out))
    panes = panes.select(*keys, F.col("_pane.start").alias("_start"), "_n")
    return window_sums(panes, "_n", keys, length_s, slide_s, "_start", out)


def to_count_rows(
    df: DataFrame,
    count: str,
    ts: str,
    keys: Sequence[str] = COUNT_KEYS,
) -> DataFrame:
    """Shape counts into stored count-table rows: routeid, vehicletype, totalcount, timestamp, recorddate."""
    route, vtype = keys
    return df.select(
        F.col(route).alias("routeid"),
        F.col(vtype).alias("vehicletype"),
        F.col(count).cast("long").alias("totalcount"),
        F.col(ts).alias("timestamp"),
        utc_day(F.col(ts)).alias("recorddate"),
    )
