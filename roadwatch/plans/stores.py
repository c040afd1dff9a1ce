"""Maintenance queries over the write histories of the keyed stores.

A keyed store keeps the last write per key, and the POI store drops a row
120 s after it was written. Reruns after lost state replay old buckets, so
the histories contain repeats, replays with a later write time, and
replays with a different count. These queries compact a history to what the
store shows and find the traces of such reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.tables import latest_by_key, live_rows
from roadwatch.schema import POI_TTL_S

POI_WRITE_KEY = ("vehicleid", "poi_id")
POI_WRITE_ORDER = ("written_at", "batch_id", "distance", "lat", "lng")
COUNT_WRITE_KEY = ("target", "routeid", "recorddate", "vehicletype")
COUNT_WRITE_ORDER = ("written_at", "batch_id", "totalcount")

POI_WRITE_COLUMNS = (
    "vehicleid",
    "poi_id",
    "distance",
    "vehicletype",
    "timestamp",
    "lat",
    "lng",
    "batch_id",
    "written_at",
)
COUNT_WRITE_COLUMNS = (
    "target",
    "routeid",
    "vehicletype",
    "totalcount",
    "timestamp",
    "recorddate",
    "batch_id",
    "written_at",
)


def poi_writes_current(writes: DataFrame) -> DataFrame:
    """The POI store's contents ignoring expiry: the last write per (vehicleid, poi_id)."""
    return latest_by_key(writes, POI_WRITE_KEY, POI_WRITE_ORDER, columns=POI_WRITE_COLUMNS)


def poi_writes_live(writes: DataFrame, ttl_s: int = POI_TTL_S, every_s: int = 3600) -> DataFrame:
    """Rows of the POI store alive at each grid instant, each write living ``ttl_s`` from ``written_at``.

    A later replay of an old bucket is a new write, so it extends its row's life.
    """
    return live_rows(
        writes,
        "written_at",
        POI_WRITE_KEY,
        POI_WRITE_ORDER,
        ttl_s,
        every_s,
        columns=POI_WRITE_COLUMNS,
    )


def total_writes_current(writes: DataFrame) -> DataFrame:
    """The count stores' contents: last write per (target, routeid, recorddate, vehicletype).

    The last write wins even when it lowers a count, as a store upsert does.
    """
    return latest_by_key(writes, COUNT_WRITE_KEY, COUNT_WRITE_ORDER, columns=COUNT_WRITE_COLUMNS)


def conflicting_count_writes(writes: DataFrame) -> DataFrame:
    """Buckets written more than once to a count store with different counts.

    One row per (target, routeid, vehicletype, batch_id) whose writes disagree,
    with the number of writes, the count range and the first and last write time.
    """
    return (
        writes.groupBy("target", "routeid", "vehicletype", "batch_id")
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.min("totalcount").alias("min_count"),
            F.max("totalcount").alias("max_count"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
        )
        .filter(F.col("min_count") < F.col("max_count"))
    )
