"""Quality checks of landed readings against the wire schema and coordinate text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.geo import parse_coordinate
from roadwatch.schema import READING_COLUMNS

# Wire fields that must be present on every reading (all of them are required).
REQUIRED_FIELDS = tuple(c for c in READING_COLUMNS if c != "seq")


def failed_readings(readings: DataFrame, key: str = "seq") -> DataFrame:
    """Rows that break the wire schema or carry unreadable coordinates, with the reason.

    ``reason`` is the first that applies of ``null_field`` (a required field is
    null), ``bad_longitude`` and ``bad_latitude`` (text that does not parse).
    Plausibility (negative speed, unknown types, odd ids) is not checked. One
    row per distinct ``key``; repeated deliveries of a key collapse.
    """
    any_null = F.lit(False)
    for c in REQUIRED_FIELDS:
        any_null = any_null | F.col(c).isNull()
    reason = (
        F.when(any_null, F.lit("null_field"))
        .when(parse_coordinate("longitude").isNull(), F.lit("bad_longitude"))
        .when(parse_coordinate("latitude").isNull(), F.lit("bad_latitude"))
    )
    checked = readings.select(key, reason.alias("reason")).filter(F.col("reason").isNotNull())
    rank = (
        F.when(F.col("reason") == "null_field", 0)
        .when(F.col("reason") == "bad_longitude", 1)
        .otherwise(2)
    )
    return (
        checked.groupBy(key)
        .agg(F.min_by("reason", rank).alias("reason"))
        .select(key, "reason")
    )
