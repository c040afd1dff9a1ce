"""Forecasts of newly seen vehicles, made from earlier days only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.plans.traffic import count_sightings

# Vehicles of all groups that an hour of the day must have for its own share to count as much as the even one.
STEADY = 50.0


def traffic_forecast(readings: DataFrame, steady: float = STEADY) -> DataFrame:
    """Expected newly seen vehicles per route, type and hour of the day after each day with readings, and what came.

    A group's mean per hour so far is spread over the day as the vehicles of all groups were on the days before. Hours with
    few vehicles lean towards an even spread. The days (one value each) pass through the driver; nothing else does.
    """
    day_of = F.floor(F.col("ts_ms") / 86_400_000).cast("int")
    days = sorted(r.day for r in readings.select(day_of.alias("day")).distinct().collect())
    if not days:
        days = [0]
    calendar = F.array(*map(F.lit, [*days, days[-1] + 1]))

    group = ["route_id", "vehicle_type"]
    hour_of = F.pmod(F.floor(F.unix_seconds("batch_ts") / 3600), F.lit(24)).cast("int")
    day = F.floor(F.unix_seconds("batch_ts") / 86_400).cast("int")
    counts = count_sightings(readings).groupBy(*group, day.alias("day"), hour_of.alias("hour")).agg(F.count(F.lit(1)).alias("n"))

    # Every later day of a group, with its vehicles on all days before.
    firsts = counts.groupBy(*group).agg(F.min("day").alias("first_day"))
    later = firsts.select(*group, "first_day", F.posexplode(calendar).alias("days_before", "day")).filter("day >= first_day")
    per_day = counts.groupBy(*group, "day").agg(F.sum("n").alias("n"))
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = _left(later, per_day, [*group, "day"], "n").withColumn("so_far", F.sum("n").over(before)).filter("day > first_day")

    # How all vehicles of the days before were spread over the hours; at most 24 rows a day.
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    grid = readings.sparkSession.range(1).select(F.explode(calendar).alias("day")).select("day", hours)
    grid = _left(grid, counts.groupBy("day", "hour").agg(F.sum("n").alias("n")), ["day", "hour"], "n")
    earlier = Window.partitionBy("hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("in_hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    even = F.avg("in_hour").over(Window.partitionBy("day"))
    grid = grid.select("day", "hour", ((F.col("in_hour") + steady) / (even + steady)).alias("lift"))

    rows = later.select(*group, "day", "days_before", "so_far").join(F.broadcast(grid), "day")
    rows = _left(rows, counts, [*group, "day", "hour"], "n")
    return rows.select(
        F.col("route_id").alias("routeid"),
        F.col("vehicle_type").alias("vehicletype"),
        F.timestamp_seconds(F.col("day").cast("long") * 86_400 + F.col("hour") * 3600).alias("hour"),
        F.when(F.col("day") <= days[-1], F.col("n")).alias("actual"),
        (F.col("so_far") / (24 * F.col("days_before")) * F.col("lift")).alias("forecast"),
    )


def _left(rows: DataFrame, other: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with ``value`` of ``other`` where all keys agree, null ones included, and 0 elsewhere."""
    other = other.select(F.struct(*keys).alias("_key"), value)
    return rows.join(other, F.struct(*keys) == F.col("_key"), "left").drop("_key").fillna(0, [value])
