"""Traffic analysis of landed readings: congestion, density maps, journeys between fences and headways at them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.geo import parse_coordinates
from roadwatch.functions.time import bucket_ts
from roadwatch.operators.geofence import match_pois
from roadwatch.operators.sequences import run_ends, with_previous
from roadwatch.schema import POI_TTL_S

HOUR_S = 3600
# Latitude at which the square web map ends.
MAX_MAP_LAT = 85.0511
# Speeds are ranked in steps of one part in this many of a km/h, and exactly within the steps that matter.
SPEED_STEPS = 100


def free_flow_speeds(speeds: DataFrame, share: float = 0.85) -> DataFrame:
    """The exact ``share`` quantile of ``speed`` per ``route_id``, interpolated between neighbours.

    Readings are first counted per speed, then per narrow speed step. The steps' running
    counts tell which of them hold the wanted ranks, and only speeds in those are ranked one by
    one, so no task ever holds a route's speeds.
    """
    per_speed = speeds.groupBy("route_id", "speed").agg(F.count(F.lit(1)).alias("n"))
    per_speed = per_speed.withColumn("step", F.floor(F.col("speed") * SPEED_STEPS))
    by_step = Window.partitionBy("route_id").orderBy("step")
    steps = (
        per_speed.groupBy("route_id", "step")
        .agg(F.sum("n").alias("in_step"))
        .withColumn("before", F.sum("in_step").over(by_step) - F.col("in_step"))
        .withColumn("rank", (F.sum("in_step").over(Window.partitionBy("route_id")) - 1) * F.lit(share))
        .filter((F.col("before") <= F.ceil("rank")) & (F.col("before") + F.col("in_step") > F.floor("rank")))
        .select(F.col("route_id").alias("_route"), F.col("step").alias("_step"), "before", "rank")
    )
    same_step = F.col("route_id").eqNullSafe(F.col("_route")) & (F.col("step") == F.col("_step"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("route_id", "step").orderBy("speed"))
    ranked = per_speed.join(steps, same_step).withColumn("upto", upto)

    def speed_at(rank):
        return F.max(F.when((F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank), F.col("speed")))

    below, above = speed_at(F.floor("rank")), speed_at(F.ceil("rank"))
    part = F.max(F.col("rank") - F.floor("rank"))
    return ranked.groupBy("route_id").agg((below + (above - below) * part).alias("free_flow_speed"))


def route_congestion(readings: DataFrame) -> DataFrame:
    """Hourly mean speed of each route against its free-flow speed; a low index means congestion.

    Copies of a reading count once, and readings without a usable speed (null, NaN, infinite or
    negative) are left out. Routes are compared as sent; null is a route of its own.
    """
    usable = (F.col("speed") >= 0) & (F.col("speed") < float("inf"))
    r = readings.select("seq", "route_id", "vehicle_id", "speed", bucket_ts("ts_ms", HOUR_S).alias("hour"))
    r = r.filter(usable).distinct()
    per_vehicle = r.groupBy("route_id", "hour", "vehicle_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed").alias("total")
    )
    hourly = per_vehicle.groupBy(F.col("route_id").alias("routeid"), "hour").agg(
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("total") / F.sum("n")).alias("mean_speed"),
    )
    free = free_flow_speeds(r)
    index = F.when(F.col("free_flow_speed") != 0, F.col("mean_speed") / F.col("free_flow_speed"))
    return hourly.join(free, F.col("routeid").eqNullSafe(F.col("route_id"))).select(
        "routeid", "hour", "readings", "vehicles", "mean_speed", "free_flow_speed", index.alias("speed_index")
    )


def traffic_heatmap(readings: DataFrame, zoom: int = 14) -> DataFrame:
    """Readings and vehicles per web-map tile and hour; copies of a reading count once.

    Readings without readable coordinates, or off the map, are left out.
    """
    r = parse_coordinates(readings.select("seq", "vehicle_id", "latitude", "longitude", "ts_ms"))
    r = r.filter((F.abs("lat") <= MAX_MAP_LAT) & (F.col("lng") >= -180) & (F.col("lng") < 180))
    size = F.lit(float(1 << zoom))
    north = F.asinh(F.tan(F.radians("lat"))) / F.pi()
    placed = r.select(
        "seq",
        "vehicle_id",
        bucket_ts("ts_ms", HOUR_S).alias("hour"),
        F.floor(size * (F.col("lng") + 180) / 360).alias("tile_x"),
        F.floor(size * (1 - north) / 2).alias("tile_y"),
    ).distinct()
    tile = ["hour", "tile_x", "tile_y"]
    per_vehicle = placed.groupBy(*tile, "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy(*tile).agg(F.sum("n").alias("readings"), F.count(F.lit(1)).alias("vehicles"))


def poi_journeys(readings: DataFrame, pois: DataFrame, max_s: int = 3600) -> DataFrame:
    """How many vehicles go from one fence to another, and how long they take.

    A vehicle makes a journey from each fence it has left to each it has entered between two
    successive times at which it is in any fence, if these are at most ``max_s`` apart. Times are
    compared within spans of ``max_s`` and the span before, so a vehicle's history is never one group.
    """
    seconds = F.unix_seconds("timestamp").alias("at_s")
    stops = match_pois(readings, pois).groupBy("vehicleid", seconds).agg(F.collect_set("poi_id").alias("places"))
    spans = stops.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"))
    span = F.floor(F.col("at_s") / F.lit(int(max_s))) + F.col("ahead")
    by_time = Window.partitionBy("vehicleid", span).orderBy("at_s")
    left = F.lag("places").over(by_time)
    moves = spans.select(
        "vehicleid",
        "ahead",
        (F.col("at_s") - F.lag("at_s").over(by_time)).alias("took_s"),
        F.array_except(left, "places").alias("left"),
        F.array_except("places", left).alias("entered"),
    ).filter((F.col("ahead") == 0) & (F.col("took_s") <= max_s))
    journeys = moves.select("vehicleid", "took_s", "entered", F.explode("left").alias("from_poi"))
    journeys = journeys.select("vehicleid", "took_s", "from_poi", F.explode("entered").alias("to_poi"))
    per_vehicle = journeys.groupBy("from_poi", "to_poi", "vehicleid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("took_s").alias("total_s"), F.min("took_s").alias("least_s")
    )
    return per_vehicle.groupBy("from_poi", "to_poi").agg(
        F.sum("n").alias("journeys"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.sum("total_s") / F.sum("n")).alias("mean_s"),
        F.min("least_s").alias("shortest_s"),
    )


def route_headways(readings: DataFrame, pois: DataFrame, gap_s: int = POI_TTL_S, break_s: int = HOUR_S) -> DataFrame:
    """Time between successive vehicles of a route and type at each fence, and the wait of someone who comes at random.

    A vehicle arrives at a fence when it was not there in the ``gap_s`` before. Headways over ``break_s`` are breaks in
    service and left out. Arrivals are counted per 5 s bucket first; those of one bucket have headways of 0.
    """
    hits = match_pois(readings, pois, keep=("seq", "ts_ms", "route_id")).distinct()
    group = ["poi_id", "route_id", "vehicletype"]
    arrivals = run_ends(hits, ["poi_id", "vehicleid"], ["ts_ms", "seq"], gap_s, [*group, "timestamp"], "timestamp")
    buckets = arrivals.groupBy(*group, F.unix_seconds("timestamp").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    buckets = with_previous(buckets.withColumn("ms", F.col("at") * 1000), group, ["at"], ["at"], ms="ms", slot_s=HOUR_S)
    gap = F.col("at") - F.col("previous_at")
    buckets = buckets.withColumn("gap", F.when(gap <= break_s, gap))
    sums = buckets.groupBy(*group).agg(
        (F.sum("n") - F.count(F.lit(1)) + F.count("gap")).alias("headways"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("total"),
        F.sum(F.col("gap") * F.col("gap")).alias("squares"),
    )
    return sums.filter("headways > 0").select(
        "poi_id",
        F.col("route_id").alias("routeid"),
        "vehicletype",
        "headways",
        (F.col("total") / F.col("headways")).alias("mean_headway_s"),
        F.when(F.col("total") > 0, F.col("squares") / (2 * F.col("total"))).alias("mean_wait_s"),
    )
