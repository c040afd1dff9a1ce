"""Batch sources: the landed tables of the application, read with explicit schemas.

Each reader takes the folder that holds the tables. Nothing is inferred:
the columns and types are those of ``roadwatch.schema``, and a table that lacks
one or holds another type raises instead of producing wrong counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadwatch.schema import MESSAGES, POIS, READINGS
from roadwatch.schema import POI_WRITES as POI_WRITES_SCHEMA
from roadwatch.schema import TOTAL_WRITES as TOTAL_WRITES_SCHEMA

SENSOR_READINGS = "sensor_readings"
SENSOR_MESSAGES = "sensor_messages"
POINTS_OF_INTEREST = "points_of_interest"
POI_WRITES = "poi_writes"
TOTAL_WRITES = "total_writes"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read one parquet table of the folder; with ``schema``, exactly its columns, which the table must have."""
    path = table_path(tables_dir, name)
    found = spark.read.parquet(path)
    if schema is None:
        return found
    types = {f.name: f.dataType for f in found.schema}
    drifted = [f"{f.name} {f.dataType.simpleString()}" for f in schema if types.get(f.name) != f.dataType]
    if drifted:
        raise ValueError(f"{path} does not have the columns {', '.join(drifted)}; it has {found.schema.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sensor readings in the wire schema: seq, vehicle_id, ..., fuel_level."""
    return read_table(spark, tables_dir, SENSOR_READINGS, READINGS)


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw framed messages as a message-log source delivers them."""
    return read_table(spark, tables_dir, SENSOR_MESSAGES, MESSAGES)


def read_pois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fence table: poi_id, poi_lat, poi_lng, radius_km, poi_route, poi_type."""
    return read_table(spark, tables_dir, POINTS_OF_INTEREST, POIS)


def read_poi_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write history of the keyed POI-hit store."""
    return read_table(spark, tables_dir, POI_WRITES, POI_WRITES_SCHEMA)


def read_total_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write history of the two keyed count stores."""
    return read_table(spark, tables_dir, TOTAL_WRITES, TOTAL_WRITES_SCHEMA)
