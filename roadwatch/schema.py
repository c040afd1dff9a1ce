"""Schemas and default parameters of the telemetry application."""

from __future__ import annotations

from pyspark.sql import types as T

# Wire record of one sensor reading, fields in wire order; all are required.
WIRE_FIELDS = (
    ("vehicleId", "string"),
    ("vehicleType", "string"),
    ("routeId", "string"),
    ("longitude", "string"),
    ("latitude", "string"),
    ("timestamp", "long"),
    ("speed", "double"),
    ("fuelLevel", "double"),
)

READING_COLUMNS = (
    "seq",
    "vehicle_id",
    "vehicle_type",
    "route_id",
    "longitude",
    "latitude",
    "ts_ms",
    "speed",
    "fuel_level",
)

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("fuel_level", T.DoubleType()),
    ]
)

# Columns of a message-log source (the subset of a Kafka source row that is used).
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

POIS = T.StructType(
    [
        T.StructField("poi_id", T.StringType()),
        T.StructField("poi_lat", T.DoubleType()),
        T.StructField("poi_lng", T.DoubleType()),
        T.StructField("radius_km", T.DoubleType()),
        T.StructField("poi_route", T.StringType()),
        T.StructField("poi_type", T.StringType()),
    ]
)

# Write histories of the keyed stores, as landed.
POI_WRITES = T.StructType(
    [
        T.StructField("vehicleid", T.StringType()),
        T.StructField("poi_id", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("vehicletype", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

TOTAL_WRITES = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("routeid", T.StringType()),
        T.StructField("vehicletype", T.StringType()),
        T.StructField("totalcount", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("recorddate", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# Stored columns of the three output tables.
COUNT_TABLE_COLUMNS = ("routeid", "vehicletype", "totalcount", "timestamp", "recorddate")
POI_TABLE_COLUMNS = ("vehicleid", "distance", "vehicletype", "timestamp", "lat", "lng")

# Table keys of the keyed stores.
COUNT_TABLE_KEY = ("routeid", "recorddate", "vehicletype")
POI_TABLE_KEY = ("vehicleid",)

# Defaults of the application.
BATCH_INTERVAL_S = 5
VEHICLE_IDLE_S = 3600
TOTAL_IDLE_S = 3600
WINDOW_LENGTH_S = 60
WINDOW_SLIDE_S = 60
POI_TTL_S = 120
EARTH_RADIUS_KM = 6371.0
TOPIC = "traffic-data-input"

# The application's one point of interest: latitude, longitude, radius in km,
# and the route and vehicle type of its optional (normally inactive) filter.
DEFAULT_POI_LAT = 34.06454
DEFAULT_POI_LNG = -96.594215
DEFAULT_POI_RADIUS_KM = 30.0
DEFAULT_POI_ROUTE = "Route-1"
DEFAULT_POI_TYPE = "Bus"

# Order of readings within one vehicle: event time, then the delivery sequence.
READING_ORDER = ("ts_ms", "seq")
# The same for readings decoded from a message log, where the position is the tie-breaker.
MESSAGE_ORDER = ("ts_ms", "partition", "offset")
