"""Geofences: readings within a radius of points of interest, with their distance.

One fixed point is a literal filter that Catalyst folds into the scan stage.
A table of fences is matched with an equi-join on grid cells: each fence is
expanded to the cells its circle can touch, each reading gets its own cell,
and only the candidate pairs of a cell go to the exact distance test. The
cell table is broadcast when its size is checked to be small. Otherwise it is joined
by shuffle, where cells that hold more than ``CROWDED_SHARE`` of the readings are dealt into parts. So the cost
grows with readings times fences per cell rather than readings times fences, and no task gets a whole city.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.geo import haversine_km, may_be_within, parse_coordinates
from roadwatch.functions.time import bucket_ts
from roadwatch.schema import (
    BATCH_INTERVAL_S,
    DEFAULT_POI_LAT,
    DEFAULT_POI_LNG,
    DEFAULT_POI_RADIUS_KM,
    EARTH_RADIUS_KM,
)

# Edge of a grid cell in degrees.
CELL_DEG = 0.25
# Bytes of the fence-cell table up to which it is broadcast; beyond it the join shuffles.
MAX_BROADCAST_BYTES = 64 << 20
# Share of all readings that a cell may hold whole in a shuffle; at most 1 / share cells can hold more.
CROWDED_SHARE = 0.001
# Margin in degrees added around each fence's bounding box.
_EPS_DEG = 1e-6


def route_type_match(
    route: Column, vtype: Column, poi_route: Column, poi_type: Column
) -> Column:
    """Optional fence filter: exact route, and vehicle type containing a case-sensitive substring.

    A null parameter matches everything; a set parameter never matches a null
    reading field; an empty type substring matches any non-null type.
    """
    route_ok = poi_route.isNull() | (route == poi_route)
    type_ok = poi_type.isNull() | vtype.contains(poi_type)
    return F.coalesce(route_ok & type_ok, F.lit(False))


def within_radius(
    df: DataFrame,
    lat: float = DEFAULT_POI_LAT,
    lng: float = DEFAULT_POI_LNG,
    radius_km: float = DEFAULT_POI_RADIUS_KM,
    route: str | None = None,
    vehicle_type: str | None = None,
    out: str = "distance",
) -> DataFrame:
    """Rows with parsed ``lat``/``lng`` within ``radius_km`` (inclusive) of one point, with the distance.

    ``route`` and ``vehicle_type`` switch on the optional fence filter.
    """
    c_lat, c_lng, c_r = F.lit(float(lat)), F.lit(float(lng)), F.lit(float(radius_km))
    d = haversine_km(F.col("lat"), F.col("lng"), c_lat, c_lng)
    cond = (
        F.col("lat").isNotNull()
        & F.col("lng").isNotNull()
        & may_be_within(F.col("lat"), c_lat, c_r)
        & (d <= c_r)
    )
    if route is not None or vehicle_type is not None:
        cond = cond & route_type_match(
            F.col("route_id"),
            F.col("vehicle_type"),
            F.lit(route).cast("string"),
            F.lit(vehicle_type).cast("string"),
        )
    return df.filter(cond).withColumn(out, d)


def to_poi_rows(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Shape hits into stored POI rows: vehicleid, distance, vehicletype, timestamp, lat, lng."""
    return df.select(
        *extra,
        F.col("vehicle_id").alias("vehicleid"),
        F.col("distance"),
        F.col("vehicle_type").alias("vehicletype"),
        F.col("batch_ts").alias("timestamp"),
        F.col("lat"),
        F.col("lng"),
    )


def poi_hits(
    readings: DataFrame,
    lat: float = DEFAULT_POI_LAT,
    lng: float = DEFAULT_POI_LNG,
    radius_km: float = DEFAULT_POI_RADIUS_KM,
    route: str | None = None,
    vehicle_type: str | None = None,
    interval_s: int = BATCH_INTERVAL_S,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every reading within the radius of one point, as POI rows; repeats are kept.

    ``keep`` carries extra reading columns in front (for example the order key
    used to pick the latest hit).
    """
    r = readings.select(
        "vehicle_id", "vehicle_type", "route_id", "latitude", "longitude", "ts_ms", *[
            c for c in keep if c not in ("vehicle_id", "vehicle_type", "route_id", "ts_ms")
        ]
    )
    r = parse_coordinates(r).withColumn("batch_ts", bucket_ts("ts_ms", interval_s))
    hits = within_radius(r, lat, lng, radius_km, route, vehicle_type)
    return to_poi_rows(hits, extra=keep)


def _lat_cell(lat: Column) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(CELL_DEG)).cast("int")


def _lng_cell(lng: Column) -> Column:
    return F.floor(F.pmod(lng + F.lit(180.0), F.lit(360.0)) / F.lit(CELL_DEG)).cast("int")


def on_globe(lat: Column, lng: Column) -> tuple[Column, Column]:
    """The same point with its latitude in [-90, 90]: one beyond a pole lies on the other side of the globe."""
    turned = F.pmod(lat + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    beyond = F.abs(turned) > 90
    return F.when(beyond, F.signum(turned) * 180.0 - turned).otherwise(turned), F.when(beyond, lng + 180.0).otherwise(lng)


def fence_cells(pois: DataFrame) -> DataFrame:
    """Expand each fence to the grid cells its circle can reach.

    A fence's latitude band is ``radius / R`` radians; its longitude half-width
    is ``asin(sin(radius / R) / cos(lat))`` unless the circle reaches a pole,
    in which case every longitude cell is taken.
    """
    n_lng = int(round(360.0 / CELL_DEG))
    rho = F.col("radius_km") / F.lit(EARTH_RADIUS_KM)
    band = F.degrees(rho) + F.lit(_EPS_DEG)
    lat_lo = F.greatest(F.col("poi_lat") - band, F.lit(-90.0))
    lat_hi = F.least(F.col("poi_lat") + band, F.lit(90.0))
    polar = (
        (F.col("poi_lat") + band >= 90.0)
        | (F.col("poi_lat") - band <= -90.0)
        | (rho >= F.lit(math.pi / 2))
    )
    cos_lat = F.cos(F.radians(F.col("poi_lat")))
    ratio = F.when(~polar & (cos_lat > 0), F.sin(rho) / cos_lat)
    half = F.when(ratio < 1, F.degrees(F.asin(ratio)) + F.lit(_EPS_DEG))
    width = F.floor(2 * half / F.lit(CELL_DEG)).cast("int") + 2
    full = polar | half.isNull() | (width >= F.lit(n_lng))
    first_lng = _lng_cell(F.col("poi_lng") - half)
    lng_cells = F.when(full, F.sequence(F.lit(0), F.lit(n_lng - 1))).otherwise(
        F.transform(
            F.sequence(F.lit(0), width - 1), lambda i: F.pmod(first_lng + i, F.lit(n_lng))
        )
    )
    valid = F.col("radius_km") >= 0
    lat_cells = F.when(valid, F.sequence(_lat_cell(lat_lo), _lat_cell(lat_hi))).otherwise(
        F.array().cast("array<int>")
    )
    return pois.withColumn("_cell_lat", F.explode(lat_cells)).withColumn("_cell_lng", F.explode(F.when(valid, lng_cells)))


def _dealt(readings: DataFrame, cells: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_part``: crowded cells are dealt into parts that hold up to ``share`` of the readings each."""
    cell = ["_cell_lat", "_cell_lng"]
    counts = readings.groupBy(*cell).count()
    limit = max(1, int((counts.agg(F.sum("count")).first()[0] or 0) * share))
    # Fewer than 1 / share cells can be over the limit, so this table is always small.
    crowded = F.broadcast(counts.filter(F.col("count") > limit).select(*cell, F.ceil(F.col("count") / limit).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    readings = readings.join(crowded, cell, "left").withColumn("_part", F.pmod(F.xxhash64("vehicle_id", "ts_ms"), parts))
    cells = cells.join(crowded, cell, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return readings.drop("_parts"), cells.drop("_parts")


def match_pois(
    readings: DataFrame,
    pois: DataFrame,
    interval_s: int = BATCH_INTERVAL_S,
    keep: tuple[str, ...] = (),
    broadcast_limit: int = MAX_BROADCAST_BYTES,
    crowded_share: float = CROWDED_SHARE,
) -> DataFrame:
    """Match readings against a fence table: one row per (reading, fence) in range.

    A pair matches when the parsed coordinates are non-null, the distance is
    at most ``radius_km`` and the fence's optional route and type filters pass.
    Output: ``poi_id`` then the POI row columns; ``keep`` adds reading columns.
    """
    r = readings.select(
        "vehicle_id", "vehicle_type", "route_id", "latitude", "longitude", "ts_ms", *[
            c for c in keep if c not in ("vehicle_id", "vehicle_type", "route_id", "ts_ms")
        ]
    )
    r = parse_coordinates(r).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    lat, lng = on_globe(F.col("lat"), F.col("lng"))
    r = r.withColumn("_cell_lat", _lat_cell(lat)).withColumn("_cell_lng", _lng_cell(lng))

    cells = fence_cells(
        pois.select("poi_id", "poi_lat", "poi_lng", "radius_km", "poi_route", "poi_type")
    )
    texts = (F.coalesce(F.octet_length(c), F.lit(0)) for c in ("poi_id", "poi_route", "poi_type"))
    on = ["_cell_lat", "_cell_lng"]
    if (cells.agg(F.sum(sum(texts, F.lit(64)))).first()[0] or 0) <= broadcast_limit:
        cells = F.broadcast(cells)
    elif not readings.isStreaming:
        r, cells = _dealt(r, cells, crowded_share)
        on.append("_part")
    joined = r.withColumn("batch_ts", bucket_ts("ts_ms", interval_s)).join(cells, on, "inner")
    d = haversine_km(F.col("lat"), F.col("lng"), F.col("poi_lat"), F.col("poi_lng"))
    cond = (d <= F.col("radius_km")) & route_type_match(
        F.col("route_id"), F.col("vehicle_type"), F.col("poi_route"), F.col("poi_type")
    )
    hits = joined.filter(cond).withColumn("distance", d)
    return to_poi_rows(hits, extra=("poi_id", *keep))

