"""Data-quality profiles of landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vehicle types the fleet registers, in their canonical spelling.
KNOWN_VEHICLE_TYPES = ("Car", "Truck", "Bus", "Taxi", "Van")
# Canonical spelling of a route id.
ROUTE_PATTERN = r"^Route-[0-9]+$"


def key_spellings(readings: DataFrame) -> DataFrame:
    """Every spelling of the count keys as sent, with its canonical form and its volume.

    The counts are keyed by route and vehicle type exactly as sent, so case,
    space and unknown-word variants split a key's counts. One row per
    (field, value): ``canonical`` is the value trimmed and, for types, in
    title case; ``known`` tells whether the canonical form is a registered
    type or a well-formed route; ``readings`` and ``vehicles`` count rows and
    distinct exact vehicle ids.
    """
    typed = readings.select(
        F.lit("vehicle_type").alias("field"), F.col("vehicle_type").alias("value"), "vehicle_id"
    )
    routed = readings.select(
        F.lit("route_id").alias("field"), F.col("route_id").alias("value"), "vehicle_id"
    )
    both = typed.unionByName(routed)
    trimmed = F.trim(F.col("value"))
    canonical = F.when(
        F.col("field") == "vehicle_type", F.initcap(F.lower(trimmed))
    ).otherwise(trimmed)
    known = F.when(
        F.col("field") == "vehicle_type", canonical.isin(*KNOWN_VEHICLE_TYPES)
    ).otherwise(canonical.rlike(ROUTE_PATTERN))
    return (
        both.groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("vehicle_id").alias("vehicles"))
        .select(
            "field",
            "value",
            canonical.alias("canonical"),
            F.coalesce(known, F.lit(False)).alias("known"),
            "readings",
            "vehicles",
        )
    )
