"""Backfill the three stores from landed readings in one job.

First sightings are computed once and written to a table; both count stores
are computed from that table, so the per-vehicle deduplication, the widest
step, runs once and its lineage is cut before the counts. Readings that
break the wire schema or carry unreadable coordinates go to a quarantine
table. Each table is written as a new attempt of one backfill batch id and
readers see the latest attempt, so running the same backfill again leaves
what the tables show as it was.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadwatch.operators.counts import batch_counts, running_totals, to_count_rows, window_counts
from roadwatch.operators.geofence import poi_hits
from roadwatch.operators.tables import with_expiry
from roadwatch.operators.validation import failed_readings
from roadwatch.plans.traffic import count_sightings
from roadwatch.schema import POI_TTL_S, READING_ORDER
from roadwatch.streaming.sinks import batch_writer

STORES = ("total_traffic", "window_traffic", "poi_traffic")
QUARANTINE = "readings_quarantine"


def backfill_stores(
    readings: DataFrame,
    out_root: str,
    batch_id: int = 0,
    order: Sequence[str] = READING_ORDER,
    ttl_s: int = POI_TTL_S,
) -> dict[str, str]:
    """Write total_traffic, window_traffic and poi_traffic for ``readings`` under ``out_root``.

    Returns the path of each store, of the readings quarantine and of the
    staged first sightings.
    """
    spark = readings.sparkSession
    staged_path = posixpath.join(out_root, f"first_sightings-{uuid.uuid4().hex[:12]}")
    count_sightings(readings, order=order).write.mode("errorifexists").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    totals = to_count_rows(running_totals(batch_counts(staged)), count="total", ts="batch_ts")
    windows = to_count_rows(window_counts(staged), count="count", ts="window_end")
    poi = with_expiry(poi_hits(readings), "timestamp", ttl_s)

    paths = {name: posixpath.join(out_root, name) for name in STORES}
    batch_writer(paths["total_traffic"])(totals, batch_id)
    batch_writer(paths["window_traffic"])(windows, batch_id)
    batch_writer(paths["poi_traffic"])(poi, batch_id)
    paths[QUARANTINE] = posixpath.join(out_root, QUARANTINE)
    batch_writer(paths[QUARANTINE])(failed_readings(readings), batch_id)
    paths["first_sightings"] = staged_path
    return paths
