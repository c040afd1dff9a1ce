"""Readings that arrive too late for the counts, and the corrections they call for.

Arrival order is the order of ``seq``. A reading is late by the distance from its 5 s bucket to the
greatest bucket among all readings that arrived before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import bucket_ms, bucket_ts
from roadwatch.operators.counts import batch_counts, running_totals, to_count_rows, window_counts
from roadwatch.operators.tables import one_per_key

LATENESS_BOUND_S = 60
# Blocks of arrivals are grouped into blocks of blocks, each level covering this many more bits of ``seq``.
_BLOCK_BITS = 16


def with_lateness(readings: DataFrame, newest_before_ms: int | None = None) -> DataFrame:
    """Add ``late_s``: seconds by which a reading's bucket is behind the greatest one of any smaller ``seq``.

    It is negative for a reading newer than all before, and null for the first. ``newest_before_ms``
    is the greatest bucket of readings that arrived before this table. The greatest bucket so far
    is found within blocks of ``seq``, then among blocks and blocks of blocks, so no window holds more than one block.
    """
    def before(number, block):
        """The greatest bucket of smaller ``number`` in the same block."""
        return F.max("_newest").over(Window.partitionBy(block).orderBy(number).rangeBetween(Window.unboundedPreceding, -1))

    rows = readings.withColumn("_newest", bucket_ms("ts_ms")).withColumn("_block", F.shiftright("seq", _BLOCK_BITS))
    level = rows.select("_block", "_newest")
    levels = []
    for _ in range(64 // _BLOCK_BITS - 1):
        level = level.groupBy("_block").agg(F.max("_newest").alias("_newest"))
        level = level.withColumn("_parent", F.shiftright("_block", _BLOCK_BITS))
        levels.append(level.select("_block", before("_block", "_parent").alias("_before"), "_parent"))
        level = level.select(F.col("_parent").alias("_block"), "_newest")

    def among_all(inner: DataFrame, outer: DataFrame) -> DataFrame:
        outer = outer.select(F.col("_block").alias("_parent"), F.col("_before").alias("_outer"), F.col("_parent").alias("_next"))
        joined = inner.join(outer, "_parent")
        return joined.select("_block", F.greatest("_before", "_outer").alias("_before"), F.col("_next").alias("_parent"))

    blocks = reduce(among_all, levels).select("_block", "_before")
    newest = F.greatest(before("seq", "_block"), "_before", F.lit(newest_before_ms).cast("long"))
    joined = rows.join(blocks, "_block")
    return joined.select(*readings.columns, ((newest - F.col("_newest")) / 1000).cast("long").alias("late_s"))


def late_readings(with_late_s: DataFrame, bound_s: int = LATENESS_BOUND_S) -> DataFrame:
    """Readings over ``bound_s`` late, once each, with their bucket ``batch_ts`` and ``late_s``."""
    late = one_per_key(with_late_s.filter(F.col("late_s") > bound_s), ["seq"])
    return late.withColumn("batch_ts", bucket_ts("ts_ms")).select(
        *[c for c in late.columns if c != "late_s"], "batch_ts", "late_s"
    )


def on_time_readings(with_late_s: DataFrame, bound_s: int = LATENESS_BOUND_S) -> DataFrame:
    """The other readings: at most ``bound_s`` late."""
    return with_late_s.filter(F.coalesce(F.col("late_s") <= bound_s, F.lit(True))).drop("late_s")


def count_rows(first: DataFrame) -> DataFrame:
    """Rows that both count tables hold for these first sightings, with the table's name as ``target``."""
    totals = to_count_rows(running_totals(batch_counts(first)), count="total", ts="batch_ts")
    windows = to_count_rows(window_counts(first), count="count", ts="window_end")
    totals = totals.select(F.lit("total_traffic").alias("target"), "*")
    return totals.unionByName(windows.select(F.lit("window_traffic").alias("target"), "*"))


def count_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Counts that differ between two states of the count tables: to change, add (no old count) or remove (no new one)."""
    nothing = F.lit(None).cast("long")
    key = ["target", "routeid", "vehicletype", "timestamp", "recorddate"]
    both = old.select(*key, F.col("totalcount").alias("old_count"), nothing.alias("new_count")).unionByName(
        new.select(*key, nothing.alias("old_count"), F.col("totalcount").alias("new_count"))
    )
    counts = both.groupBy(*key).agg(F.max("old_count").alias("old_count"), F.max("new_count").alias("new_count"))
    return counts.filter(~F.col("old_count").eqNullSafe(F.col("new_count")))
