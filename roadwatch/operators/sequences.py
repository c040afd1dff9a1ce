"""Rows in time order per key: where runs start and end, and what came before a row.

A key can hold a third of all rows, so no step sorts a key's whole history. Rows are first reduced, or
looked at, within slots of time; only one row per key and slot goes on to a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slot(ms: str | Column, length_s: int | None) -> Column:
    """Number of the slot of ``length_s`` that holds a time in milliseconds; one slot for all times if None."""
    if length_s is None:
        return F.lit(0).cast("long")
    length_ms = F.lit(int(length_s) * 1000).cast("long")
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.call_function("div", ms - F.pmod(ms, length_ms), length_ms)


def over_gap(ms: Column, previous_ms: Column, idle_s: int | None) -> Column:
    """Whether a run starts at a time: nothing came before, or it came over ``idle_s`` earlier (never, if None)."""
    if idle_s is None:
        return previous_ms.isNull()
    return previous_ms.isNull() | (ms - previous_ms > int(idle_s) * 1000)


def run_ends(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], idle_s: int | None, columns: Sequence[str], ts: str = "batch_ts", first: bool = True
) -> DataFrame:
    """The first (or last) row of every run of a key; runs are split where ``ts`` is over ``idle_s`` after the row before.

    Two rows of one slot of length ``idle_s`` are never further apart than that. So a run
    can only start at the first row of a slot, if the key's rows before it are too old, and only end at the last.
    """
    bucket = F.unix_millis(ts)
    pick = F.min_by if first else F.max_by
    slots = rows.groupBy(*keys, time_slot(bucket, idle_s).alias("_slot")).agg(
        pick(F.struct(*columns), F.struct(*order)).alias("_row"), F.min(bucket).alias("_first_ms"), F.max(bucket).alias("_last_ms")
    )
    by_time = Window.partitionBy(*keys).orderBy("_slot")
    if first:
        slots = slots.withColumn("_beside_ms", F.lag("_last_ms").over(by_time))
        ends = over_gap(F.col("_first_ms"), F.col("_beside_ms"), idle_s)
    else:
        slots = slots.withColumn("_beside_ms", F.lead("_first_ms").over(by_time))
        ends = F.col("_beside_ms").isNull() if idle_s is None else F.col("_beside_ms").isNull() | over_gap(F.col("_beside_ms"), F.col("_last_ms"), idle_s)
    return slots.filter(ends).select("_row.*")


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], ms: str = "ts_ms", slot_s: int = 60
) -> DataFrame:
    """Add ``previous_NAME`` for each name in ``values``: the latest earlier value of the key that is not null.

    It is looked for within a slot of ``slot_s`` seconds, and else comes from the last value of the slots before.
    """
    slotted = rows.withColumn("_slot", time_slot(ms, slot_s))
    group = [*keys, "_slot"]
    latest = [F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order))).alias(v) for v in values]
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slotted.groupBy(*group).agg(*latest)
    carried = carried.select(*(F.col(c).alias(f"_of_{c}") for c in group), *(F.last(v, ignorenulls=True).over(earlier).alias(f"_carried_{v}") for v in values))
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for v in values:
        slotted = slotted.withColumn(f"previous_{v}", F.last(v, ignorenulls=True).over(within))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group))
    previous = [F.coalesce(f"previous_{v}", f"_carried_{v}").alias(f"previous_{v}") for v in values]
    return slotted.join(carried, same).select(*rows.columns, *previous)
