"""Newly seen vehicles: one reading per vehicle per batch, seen flags, first sightings.

A reading is *new* when its vehicle has no earlier reading, or when its batch
bucket lies more than ``idle_s`` after the bucket of the vehicle's previous
reading (in ``(ts_ms, seq)`` order). Every reading extends the vehicle's idle
period, seen or not, so a vehicle that keeps reporting counts once.

Plan shape. Time is cut into slots one idle period long. Two buckets of one slot are
never more than an idle period apart, so only the first reading of a vehicle's slot can be
new, and whether it is follows from the last bucket of the slot before. Readings are
therefore reduced to one row per (vehicle, slot), with map-side combine, and the gap test
runs over those rows: one per hour of a vehicle's activity, however often it reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import with_batch_time
from roadwatch.operators.expand import repeat_rows
from roadwatch.operators.sequences import over_gap, run_ends, time_slot
from roadwatch.schema import BATCH_INTERVAL_S, READING_ORDER, VEHICLE_IDLE_S


def dedup_per_batch(
    df: DataFrame,
    order: Sequence[str] = READING_ORDER,
    key: str = "vehicle_id",
    ts: str = "batch_ts",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per (key, bucket): the one with the smallest ``order``.

    ``columns`` selects what the surviving row carries (default: all columns);
    passing only what later steps need keeps the aggregation buffer small.
    Identical repeats collapse to one row.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    for c in (key, ts):
        if c not in cols:
            cols.append(c)
    first = F.min_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(key, ts).agg(first.alias("_first")).select("_first.*")


def first_sightings(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Readings of vehicles not seen within the past idle period, with their ``batch_ts``.

    One row per new reading. ``columns`` limits the carried columns (the
    vehicle id and ``batch_ts`` are always kept).
    """
    r = readings if "batch_ts" in readings.columns else with_batch_time(readings, interval_s)
    keep = list(columns) if columns is not None else [c for c in r.columns if c != "batch_ts"]
    keep = [c for c in keep if c != "batch_ts"] + ["batch_ts"]
    if "vehicle_id" not in keep:
        keep.insert(0, "vehicle_id")
    return run_ends(r, ["vehicle_id"], order, idle_s, keep)


def seen_flags(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Every reading with ``batch_ts`` and ``seen`` (not new); repeats are kept.

    Of identical repeated rows at most one is new. Readings are matched with the
    first sightings on vehicle and bucket. All others are seen as they stand; the
    few that match are counted, and their copies emitted again in chunks.
    """
    r = with_batch_time(readings, interval_s)
    cols = list(r.columns)
    firsts = first_sightings(r, idle_s=idle_s, order=order, columns=cols).select(
        F.col("vehicle_id").alias("_vid"), F.col("batch_ts").alias("_bts"), F.struct(*cols).alias("_first")
    )
    same_bucket = F.col("vehicle_id").eqNullSafe(F.col("_vid")) & (F.col("batch_ts") == F.col("_bts"))
    matched = r.join(firsts, same_bucket, "left").withColumn(
        "_is_first", F.coalesce(F.struct(*cols) == F.col("_first"), F.lit(False))
    )
    others = matched.filter(~F.col("_is_first")).select(*cols, F.lit(True).alias("seen"))
    copies = matched.filter("_is_first").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    copies = repeat_rows(copies, "_n", copy_col="_copy", spread=["vehicle_id", "batch_ts"])
    return others.unionByName(copies.select(*cols, (F.col("_copy") > 0).alias("seen")))


def vehicle_activity_runs(
    readings: DataFrame,
    idle_s: int = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
) -> DataFrame:
    """Maximal periods of activity per vehicle, split wherever a gap exceeds ``idle_s``.

    One row per (vehicle_id, run) with ``run_start`` and ``run_end`` (first and
    last bucket) and ``readings``, the rows in the run with repeats counted.
    No run breaks within a slot, so the window holds one row per slot of a vehicle.
    """
    bucket = F.unix_millis("batch_ts")
    slots = with_batch_time(readings, interval_s).groupBy("vehicle_id", time_slot(bucket, idle_s).alias("_slot")).agg(
        F.min("batch_ts").alias("_first"), F.max("batch_ts").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("vehicle_id").orderBy("_slot")
    starts = over_gap(F.unix_millis("_first"), F.unix_millis(F.lag("_last").over(w)), idle_s)
    run = slots.withColumn("_start", F.when(starts, F.col("_first")))
    run = run.withColumn("run_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return run.groupBy("vehicle_id", "run_start").agg(
        F.max("_last").alias("run_end"), F.sum("_n").cast("long").alias("readings")
    )
