"""Reports on the vehicles themselves: how far they drive, what they burn, and which are known under several ids."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.geo import haversine_km, parse_coordinates
from roadwatch.functions.time import bucket_ms, utc_day
from roadwatch.operators.sequences import over_gap, time_slot, with_previous
from roadwatch.schema import VEHICLE_IDLE_S


def _units() -> F.Column:
    """The unit behind a vehicle id: what stands before the first ``#``, in upper case and composed form, without outer white space."""

    def unit_ids(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else unicodedata.normalize("NFC", i.partition("#")[0].upper()).strip() for i in ids.to_pylist()], pa.string())

    unit_ids.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    return F.arrow_udf(unit_ids, "string")("vehicle_id")


def duplicate_vehicle_ids(readings: DataFrame, idle_s: int = VEHICLE_IDLE_S) -> DataFrame:
    """Units that send under several spellings of their id, and how often the traffic counts count them too much.

    Readings are reduced to one row per id and idle slot first, so ids are brought into one form per slot, not per reading.
    """
    bucket = bucket_ms("ts_ms")
    r = readings.select("seq", "vehicle_id", bucket.alias("at")).distinct()
    slots = r.groupBy("vehicle_id", time_slot("at", idle_s).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    starts = over_gap(F.col("first"), F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("slot")), idle_s)
    slots = slots.withColumn("new", starts.cast("long")).withColumn("unit_id", _units())
    per_unit = slots.groupBy("unit_id", "slot").agg(
        F.sum("n").alias("n"), F.sum("new").alias("new"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    starts = over_gap(F.col("first"), F.lag("last").over(Window.partitionBy("unit_id").orderBy("slot")), idle_s)
    merged = per_unit.withColumn("merged", starts.cast("long")).groupBy("unit_id").agg(
        F.sum("n").alias("readings"), F.sum("new").alias("counted"), F.sum("merged").alias("counted_merged")
    )
    spellings = slots.select("unit_id", "vehicle_id").distinct().groupBy("unit_id").agg(F.count(F.lit(1)).alias("spellings")).filter("spellings > 1")
    over = (F.col("counted") - F.col("counted_merged")).alias("overcount")
    return spellings.join(merged, "unit_id").select("unit_id", "spellings", "readings", "counted", "counted_merged", over)


def fleet_mileage(readings: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Kilometres driven, fuel used and fuel added per vehicle and UTC day; copies of a reading count once.

    Positions that a vehicle could only reach faster than ``max_kmh`` add no distance, and readings without a
    usable position or fuel level are passed over. What lies between two readings counts on the day of the later one.
    """
    r = readings.select("seq", "vehicle_id", "latitude", "longitude", "ts_ms", "fuel_level").distinct()
    r = parse_coordinates(r)
    place = F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.struct("lat", "lng", "ts_ms"))
    fuel = F.when(F.col("fuel_level").between(0, 100), F.col("fuel_level"))
    r = r.select("seq", "vehicle_id", "ts_ms", place.alias("place"), fuel.alias("fuel"))
    r = with_previous(r, ["vehicle_id"], ["ts_ms", "seq"], ["place", "fuel"])
    km = haversine_km("previous_place.lat", "previous_place.lng", "place.lat", "place.lng")
    hours = (F.col("place.ts_ms") - F.col("previous_place.ts_ms")) / 3_600_000
    r = r.withColumn("km", km).withColumn("rise", F.col("fuel") - F.col("previous_fuel"))
    day = utc_day(F.timestamp_millis("ts_ms"))
    return r.groupBy("vehicle_id", day.alias("recorddate")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.sum(F.when(F.col("km") <= max_kmh * hours, F.col("km"))), F.lit(0.0)).alias("km"),
        F.coalesce(F.sum(F.when(F.col("rise") < 0, -F.col("rise"))), F.lit(0.0)).alias("fuel_used"),
        F.coalesce(F.sum(F.when(F.col("rise") > 0, F.col("rise"))), F.lit(0.0)).alias("fuel_added"),
    )
