"""Where new points of interest would pay off: places at which many vehicles park outside every fence."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.geo import haversine_km, parse_coordinates
from roadwatch.functions.time import with_batch_time
from roadwatch.operators.geofence import match_pois
from roadwatch.operators.sequences import run_ends
from roadwatch.schema import EARTH_RADIUS_KM, READING_ORDER, VEHICLE_IDLE_S
from roadwatch.streaming.workdir import new_run_dir

RADIUS_KM = 5.0
# Candidate points lie on a grid of this many steps per degree.
STEPS = 100
_RESULT = "rank int, poi_lat double, poi_lng double, radius_km double, parkings long, vehicles long"


def parked_positions(readings: DataFrame, pois: DataFrame, idle_s: int = VEHICLE_IDLE_S) -> DataFrame:
    """Where each vehicle's periods of activity end, outside every fence whatever its route and type."""
    last = run_ends(with_batch_time(readings), ["vehicle_id"], list(READING_ORDER), idle_s, readings.columns, first=False)
    fences = pois.withColumn("poi_route", F.lit(None).cast("string")).withColumn("poi_type", F.lit(None).cast("string"))
    # A vehicle's periods end at different times, so these two name a position.
    fenced = match_pois(last, fences, keep=("ts_ms",)).select(F.col("vehicleid").alias("_vehicle"), F.col("ts_ms").alias("_ts")).distinct()
    placed = parse_coordinates(last).filter((F.abs("lat") <= 90) & (F.abs("lng") <= 180))
    same = placed["vehicle_id"].eqNullSafe(F.col("_vehicle")) & (placed["ts_ms"] == F.col("_ts"))
    return placed.join(fenced, same, "left_anti").select("vehicle_id", "lat", "lng")


def candidates_near(positions: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """Number of positions within ``radius_km`` of each grid point (``y``, ``x`` in steps of a degree) that has any."""
    around = radius_km / EARTH_RADIUS_KM
    band = F.degrees(F.lit(around)) + 1e-6
    south, north = F.ceil(F.greatest(F.col("lat") - band, F.lit(-90.0)) * STEPS), F.floor(F.least(F.col("lat") + band, F.lit(90.0)) * STEPS)
    ratio = F.sin(F.lit(around)) / F.cos(F.radians("lat"))
    # Next to a pole the circle reaches every longitude.
    reach = F.when((F.abs("lat") + band < 90) & (ratio < 1), F.degrees(F.asin(ratio)) + 1e-6).otherwise(180.0)
    west = F.ceil((F.col("lng") - reach) * STEPS)
    east = F.least(F.floor((F.col("lng") + reach) * STEPS), west + 360 * STEPS - 1)
    spots = positions.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("n"))
    grid = spots.select("*", F.explode(F.sequence(south, north)).alias("y"), west.alias("west"), east.alias("east"))
    grid = grid.select("lat", "lng", "n", "y", F.explode(F.sequence("west", "east")).alias("x"))
    grid = grid.withColumn("x", F.pmod(F.col("x") + 180 * STEPS, F.lit(360 * STEPS)) - 180 * STEPS)
    near = haversine_km(F.col("lat"), F.col("lng"), F.col("y") / STEPS, F.col("x") / STEPS) <= radius_km
    return grid.filter(near).groupBy("y", "x").agg(F.sum("n").alias("n"))


def suggested_pois(readings: DataFrame, pois: DataFrame, count: int = 10, radius_km: float = RADIUS_KM) -> DataFrame:
    """Up to ``count`` points, each with the most parked positions around it that no point before it covers.

    Every grid point's number of positions is counted once. Each choice then takes away only what the positions it covers had
    added to the points near them. One row per choice passes through the driver.
    """
    spark = readings.sparkSession
    run = new_run_dir(spark, "suggested_pois")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(posixpath.join(run, name))
        return spark.read.schema(rows.schema).parquet(posixpath.join(run, name))

    left = written(parked_positions(readings, pois), "positions-0")
    counts = written(candidates_near(left, radius_km), "counts-0")
    chosen = []
    for rank in range(1, count + 1):
        # The most positions; of equals the smallest latitude, then the smallest longitude.
        best = counts.agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "y", "x")).alias("best")).first().best
        if best is None or best.minus_n == 0:
            break
        lat, lng = best.y / STEPS, best.x / STEPS
        covered = haversine_km(F.col("lat"), F.col("lng"), F.lit(lat), F.lit(lng)) <= radius_km
        gone = left.filter(covered)
        totals = gone.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("vehicle_id").alias("vehicles")).first()
        chosen.append((rank, lat, lng, radius_km, totals.n, totals.vehicles))
        less = candidates_near(gone, radius_km).select("y", "x", (-F.col("n")).alias("n"))
        counts = written(counts.union(less).groupBy("y", "x").agg(F.sum("n").alias("n")).filter("n > 0"), f"counts-{rank}")
        left = written(left.filter(~covered), f"positions-{rank}")
    return spark.createDataFrame(chosen, _RESULT)
