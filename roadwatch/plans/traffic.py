"""End-to-end batch forms of the application's three outputs and their derived views.

Each function takes decoded readings (from landed tables, a decoded message
log, or one micro-batch of a stream) and returns the rows that the live job
writes to its stores, in the stores' column names:

* ``total_traffic``: running count of newly seen vehicles per route and type,
  one row per 5 s bucket that adds any, restarting after an idle hour;
* ``window_traffic``: newly seen vehicles per route and type per minute;
* ``poi_traffic``: every reading near the point of interest, with its distance.

Time is event time: buckets and windows come from the reading's own
timestamp, so a backfill reproduces what the live job wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.counts import (
    batch_counts,
    running_totals,
    to_count_rows,
    total_runs,
    window_counts,
)
from roadwatch.operators.geofence import match_pois, poi_hits
from roadwatch.operators.sightings import first_sightings
from roadwatch.operators.tables import latest_by_key, live_rows, with_expiry
from roadwatch.schema import (
    BATCH_INTERVAL_S,
    COUNT_TABLE_KEY,
    DEFAULT_POI_LAT,
    DEFAULT_POI_LNG,
    DEFAULT_POI_RADIUS_KM,
    DEFAULT_POI_ROUTE,
    DEFAULT_POI_TYPE,
    POI_TABLE_COLUMNS,
    POI_TABLE_KEY,
    POI_TTL_S,
    READING_ORDER,
    TOTAL_IDLE_S,
    VEHICLE_IDLE_S,
    WINDOW_LENGTH_S,
    WINDOW_SLIDE_S,
)


def count_sightings(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """First sightings carrying only what the counts need: vehicle, route, type, order key, bucket."""
    cols = ["vehicle_id", "route_id", "vehicle_type", *[c for c in order if c != "vehicle_id"]]
    return first_sightings(readings, idle_s=idle_s, interval_s=interval_s, order=order, columns=cols)


def new_vehicle_counts(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Newly seen vehicles per route, type and 5 s bucket: route_id, vehicle_type, batch_ts, new_vehicles."""
    return batch_counts(count_sightings(readings, idle_s, interval_s, order))


def total_traffic(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    total_idle_s: int | None = TOTAL_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Rows of the total_traffic store: a running total per route and type at each bucket that adds to it.

    ``total_idle_s=None`` switches the totals' idle restart off.
    """
    counts = new_vehicle_counts(readings, idle_s, interval_s, order)
    totals = running_totals(counts, idle_s=total_idle_s)
    return to_count_rows(totals, count="total", ts="batch_ts")


def traffic_runs(
    readings: DataFrame,
    idle_s: int | None = VEHICLE_IDLE_S,
    total_idle_s: int | None = TOTAL_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Runs of each route and type's running total between idle restarts, with their final totals."""
    counts = new_vehicle_counts(readings, idle_s, interval_s, order)
    return total_runs(counts, idle_s=total_idle_s)


def window_traffic(
    readings: DataFrame,
    length_s: int = WINDOW_LENGTH_S,
    slide_s: int = WINDOW_SLIDE_S,
    idle_s: int | None = VEHICLE_IDLE_S,
    interval_s: int = BATCH_INTERVAL_S,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Rows of the window_traffic store: newly seen vehicles per route and type per window.

    ``timestamp`` is the window end and ``recorddate`` its UTC day.
    """
    first = count_sightings(readings, idle_s, interval_s, order)
    counts = window_counts(first, length_s=length_s, slide_s=slide_s, interval_s=interval_s)
    return to_count_rows(counts, count="count", ts="window_end")


def current_counts(count_rows: DataFrame) -> DataFrame:
    """Contents of a count store after its writes: the last row per (routeid, recorddate, vehicletype)."""
    return latest_by_key(count_rows, COUNT_TABLE_KEY, ["timestamp"])


def poi_traffic(
    readings: DataFrame,
    lat: float = DEFAULT_POI_LAT,
    lng: float = DEFAULT_POI_LNG,
    radius_km: float = DEFAULT_POI_RADIUS_KM,
    route: str | None = None,
    vehicle_type: str | None = None,
    interval_s: int = BATCH_INTERVAL_S,
) -> DataFrame:
    """Rows of the poi_traffic store: every reading in range of the point, not deduplicated."""
    return poi_hits(readings, lat, lng, radius_km, route, vehicle_type, interval_s)


def poi_traffic_route_type(
    readings: DataFrame,
    route: str = DEFAULT_POI_ROUTE,
    vehicle_type: str = DEFAULT_POI_TYPE,
) -> DataFrame:
    """POI hits with the point's optional route and vehicle-type filter switched on."""
    return poi_hits(readings, route=route, vehicle_type=vehicle_type)


def poi_traffic_expiring(readings: DataFrame, ttl_s: int = POI_TTL_S) -> DataFrame:
    """POI rows for a store without native expiry: each carries ``expires_at``."""
    return with_expiry(poi_traffic(readings), "timestamp", ttl_s)


def poi_traffic_current(readings: DataFrame, order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Contents of the POI store ignoring expiry: the hit of each vehicle's latest reading."""
    hits = poi_hits(readings, keep=tuple(order))
    return latest_by_key(hits, POI_TABLE_KEY, list(order), columns=POI_TABLE_COLUMNS)


def poi_traffic_live(
    readings: DataFrame,
    ttl_s: int = POI_TTL_S,
    every_s: int = 3600,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Vehicles visible in the POI store at each grid instant when every write lives ``ttl_s``."""
    hits = poi_hits(readings, keep=tuple(order))
    return live_rows(
        hits, "timestamp", POI_TABLE_KEY, list(order), ttl_s, every_s, columns=POI_TABLE_COLUMNS
    )


def poi_traffic_multi(readings: DataFrame, pois: DataFrame) -> DataFrame:
    """Every reading matched against every fence in range: poi_id plus the POI row columns."""
    return match_pois(readings, pois)


def poi_traffic_multi_live(
    readings: DataFrame,
    pois: DataFrame,
    ttl_s: int = POI_TTL_S,
    every_s: int = 3600,
    order: Sequence[str] = READING_ORDER,
) -> DataFrame:
    """Vehicles visible per fence at each grid instant when each fence's hits live ``ttl_s``."""
    hits = match_pois(readings, pois, keep=tuple(order))
    return live_rows(
        hits,
        "timestamp",
        ["poi_id", *POI_TABLE_KEY],
        list(order),
        ttl_s,
        every_s,
        columns=["poi_id", *POI_TABLE_COLUMNS],
    )


def poi_window_counts(
    readings: DataFrame,
    pois: DataFrame,
    length_s: int = WINDOW_LENGTH_S,
) -> DataFrame:
    """Hits and distinct vehicles per fence in each tumbling window of the hit's bucket."""
    hits = match_pois(readings, pois)
    win = F.window("timestamp", f"{int(length_s)} seconds")
    return hits.groupBy("poi_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct("vehicleid").alias("vehicles"),
    ).select(
        "poi_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "hits",
        "vehicles",
    )


def poi_visits(
    readings: DataFrame,
    pois: DataFrame,
    gap_s: int = POI_TTL_S,
) -> DataFrame:
    """Visits of vehicles to fences, with their dwell time.

    A visit is a maximal run of a vehicle's hits at one fence in which each
    hit's bucket is at most ``gap_s`` after the previous one; with the default
    gap, the POI row lifetime, a visit is a span in which the vehicle stays
    visible in the POI store without a break. One row per (poi_id, vehicleid,
    visit): visit_start and visit_end (first and last bucket with a hit),
    hits (hit rows, repeats counted) and dwell_s (seconds from start to end).
    Hits are counted per (fence, vehicle, bucket) before the window, so a
    partition holds at most one row per 5 s bucket of one vehicle at one fence.
    """
    hits = match_pois(readings, pois)
    per_bucket = hits.groupBy("poi_id", "vehicleid", "timestamp").agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("poi_id", "vehicleid").orderBy("timestamp")
    t = F.unix_seconds(F.col("timestamp"))
    gap = t - F.lag(t).over(w)
    starts = per_bucket.withColumn(
        "_start", F.when(gap.isNull() | (gap > F.lit(int(gap_s))), F.col("timestamp"))
    )
    runs = starts.withColumn(
        "visit_start",
        F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    visits = runs.groupBy("poi_id", "vehicleid", "visit_start").agg(
        F.max("timestamp").alias("visit_end"), F.sum("_n").cast("long").alias("hits")
    )
    dwell = F.unix_seconds("visit_end") - F.unix_seconds("visit_start")
    return visits.withColumn("dwell_s", dwell.cast("long"))
