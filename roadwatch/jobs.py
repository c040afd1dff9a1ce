"""Batch jobs over a folder of landed tables.

Every function takes a ``SparkSession`` and the folder that holds the
application's parquet tables and returns the job's result as a
DataFrame; nothing is collected. Jobs that keep a table write it first. They are the batch
(backfill) forms of the live jobs in ``roadwatch.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.functions.geo import parse_coordinates, with_distance
from roadwatch.functions.time import with_batch_time
from roadwatch.operators.sightings import (
    dedup_per_batch,
    first_sightings as first_sightings_of,
    seen_flags as seen_flags_of,
    vehicle_activity_runs as vehicle_activity_runs_of,
)
from roadwatch.operators.validation import failed_readings
from roadwatch.plans import fleet, forecast, mobility, parking, quality, stores, traffic
from roadwatch.schema import DEFAULT_POI_LAT, DEFAULT_POI_LNG, MESSAGE_ORDER
from roadwatch.sources import avro
from roadwatch.sources.tables import (
    read_messages,
    read_poi_writes,
    read_pois,
    read_readings,
    read_total_writes,
)
from roadwatch.streaming.sinks import BATCH_ID, batch_writer, read_batches
from roadwatch.streaming.workdir import new_run_dir


def _written(name: str, rows: DataFrame) -> DataFrame:
    """Write a job's rows as a table in a fresh folder below ``spark.checkpoint.dir``; returns what the table shows."""
    path = new_run_dir(rows.sparkSession, name)
    batch_writer(path)(rows, 0)
    return read_batches(rows.sparkSession, path, rows.schema).drop(BATCH_ID)


# Counts of newly seen vehicles


def total_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of newly seen vehicles per route and type, restarting after an idle hour; written as a table."""
    return _written("total_traffic", traffic.total_traffic(read_readings(spark, tables_dir)))


def total_traffic_no_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of newly seen vehicles that never restart."""
    return traffic.total_traffic(read_readings(spark, tables_dir), total_idle_s=None)


def total_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of each route and type's running total between idle restarts."""
    return traffic.traffic_runs(read_readings(spark, tables_dir))


def window_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly seen vehicles per route and type in each 60 s tumbling window; written as a table."""
    return _written("window_traffic", traffic.window_traffic(read_readings(spark, tables_dir)))


def window_traffic_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly seen vehicles per route and type in 30 s windows sliding every 10 s."""
    return traffic.window_traffic(read_readings(spark, tables_dir), length_s=30, slide_s=10)


def total_traffic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of the total_traffic store after all writes."""
    return traffic.current_counts(traffic.total_traffic(read_readings(spark, tables_dir)))


def window_traffic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents of the window_traffic store after all writes."""
    return traffic.current_counts(traffic.window_traffic(read_readings(spark, tables_dir)))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly seen vehicles per route, type and 5 s bucket."""
    return traffic.new_vehicle_counts(read_readings(spark, tables_dir))


# Readings, buckets and sightings


def batch_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the start of its 5 s batch bucket."""
    return with_batch_time(read_readings(spark, tables_dir))


def batch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest reading per vehicle and 5 s bucket."""
    return dedup_per_batch(with_batch_time(read_readings(spark, tables_dir)))


def seen_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading flagged by whether its vehicle was seen within the past idle hour."""
    return seen_flags_of(read_readings(spark, tables_dir))


def first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of vehicles not seen within the past idle hour."""
    return first_sightings_of(read_readings(spark, tables_dir))


def vehicle_activity_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of activity per vehicle, split at idle gaps over an hour."""
    return vehicle_activity_runs_of(read_readings(spark, tables_dir))


def readings_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings that break the wire schema or carry unreadable coordinates; written as a quarantine table."""
    return _written("readings_quarantine", failed_readings(read_readings(spark, tables_dir)))


def key_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of route and vehicle type as sent, with its canonical form and volume."""
    return quality.key_spellings(read_readings(spark, tables_dir))


# Positions and geofences


def parsed_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's text coordinates parsed to numbers, nulls for bad text."""
    r = read_readings(spark, tables_dir).select("seq", "vehicle_id", "latitude", "longitude")
    return parse_coordinates(r).select("seq", "vehicle_id", "lat", "lng")


def reading_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every reading to the default point of interest."""
    r = read_readings(spark, tables_dir).select("seq", "vehicle_id", "latitude", "longitude")
    r = with_distance(parse_coordinates(r), DEFAULT_POI_LAT, DEFAULT_POI_LNG)
    return r.select("seq", "vehicle_id", "lat", "lng", "distance_km")


def poi_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading within 30 km of the default point of interest, with its distance; written with an expiry time."""
    return poi_traffic_expiring(spark, tables_dir).drop("expires_at")


def poi_traffic_route_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI hits limited to the point's route and vehicle-type filter."""
    return traffic.poi_traffic_route_type(read_readings(spark, tables_dir))


def poi_traffic_expiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI hits with the instant each stops being visible; written as a table."""
    return _written("poi_traffic", traffic.poi_traffic_expiring(read_readings(spark, tables_dir)))


def poi_traffic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last POI hit per vehicle, ignoring expiry."""
    return traffic.poi_traffic_current(read_readings(spark, tables_dir))


def poi_traffic_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles visible in the POI store at each whole UTC hour."""
    return traffic.poi_traffic_live(read_readings(spark, tables_dir))


def poi_traffic_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading matched against every fence of the fence table."""
    return traffic.poi_traffic_multi(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


def poi_traffic_multi_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles visible per fence at each whole UTC hour."""
    return traffic.poi_traffic_multi_live(
        read_readings(spark, tables_dir), read_pois(spark, tables_dir)
    )


def poi_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct vehicles per fence in each 60 s window."""
    return traffic.poi_window_counts(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


def poi_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of vehicles to the fences of the fence table, with their dwell time."""
    return traffic.poi_visits(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


# Traffic analysis


def route_congestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly speed on each route against its free-flow speed."""
    return mobility.route_congestion(read_readings(spark, tables_dir))


def traffic_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and vehicles per map tile and hour."""
    return mobility.traffic_heatmap(read_readings(spark, tables_dir))


def poi_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys of vehicles between the fences of the fence table, with their duration."""
    return mobility.poi_journeys(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between successive vehicles of a route at each fence, with the mean wait."""
    return mobility.route_headways(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


def suggested_pois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten points where most vehicles park outside every fence of the fence table."""
    return parking.suggested_pois(read_readings(spark, tables_dir), read_pois(spark, tables_dir))


def traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected newly seen vehicles per route, type and hour of each next day, beside what came."""
    return forecast.traffic_forecast(read_readings(spark, tables_dir))


# Vehicles


def duplicate_vehicle_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles sent under several spellings of their id, and how often the counts count them too much."""
    return fleet.duplicate_vehicle_ids(read_readings(spark, tables_dir))


def fleet_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres driven, fuel used and fuel added per vehicle and day."""
    return fleet.fleet_mileage(read_readings(spark, tables_dir))


# Store histories


def poi_writes_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The POI store's write history compacted to the last write per vehicle and fence."""
    return stores.poi_writes_current(read_poi_writes(spark, tables_dir))


def poi_writes_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the POI store alive at each whole UTC hour."""
    return stores.poi_writes_live(read_poi_writes(spark, tables_dir))


def total_writes_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count stores' write history compacted to their current contents."""
    return stores.total_writes_current(read_total_writes(spark, tables_dir))


def conflicting_count_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buckets written more than once to a count store with different counts."""
    return stores.conflicting_count_writes(read_total_writes(spark, tables_dir))


# The message log


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each framed message decoded into a reading; undecodable rows dropped, repeats kept."""
    return avro.decode_readings(read_messages(spark, tables_dir))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message positions that do not decode, with the reason."""
    return avro.quarantine(read_messages(spark, tables_dir))


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings landed once per message position as a table; messages that do not decode go to another."""
    log = _written("decoded_messages", avro.decoded_log(read_messages(spark, tables_dir)))
    _written("messages_quarantine", avro.log_quarantine(log))
    return _written("landed_readings", avro.distinct_positions(avro.log_readings(log)))


def total_traffic_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of newly seen vehicles computed from the raw message log."""
    # Copies of a message share its bucket, so the counts need no pass to remove them.
    readings = avro.landed_readings(read_messages(spark, tables_dir), dedup=False)
    return traffic.total_traffic(readings, order=MESSAGE_ORDER)


def window_traffic_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts of newly seen vehicles computed from the raw message log."""
    readings = avro.landed_readings(read_messages(spark, tables_dir), dedup=False)
    return traffic.window_traffic(readings, order=MESSAGE_ORDER)


def poi_traffic_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI hits near the default point, one per decoded message row."""
    return traffic.poi_traffic(decode_readings(spark, tables_dir))
