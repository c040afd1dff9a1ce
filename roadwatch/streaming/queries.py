"""Structured Streaming queries of the application.

The live application is a few queries connected by tables:

* ingest: messages -> decoded log (file sink, exactly once); bad messages keep
  their reason and bytes, and the quarantine is a view of the log;
* counts: readings -> what is known of each vehicle's idle slot (state) -> first sightings -> both count tables,
  so vehicles are deduplicated once;
* poi: readings -> POI hits (stateless).

With a watermark, state is forgotten once it has passed, and readings behind it are dropped. Without
one (``watermark_s=None``) no reading is too late: counts that were written are corrected.

Every query has its own checkpoint, so each resumes where it stopped. The
store tables are written per micro-batch by ``roadwatch.streaming.sinks`` and ``roadwatch.streaming.tables``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.time import bucket_ms
from roadwatch.operators.geofence import match_pois, poi_hits
from roadwatch.operators.tables import with_expiry
from roadwatch.schema import (
    BATCH_INTERVAL_S,
    POI_TTL_S,
    READING_ORDER,
    VEHICLE_IDLE_S,
)
from roadwatch.streaming.sinks import batch_writer

# Lateness allowed before a reading is dropped from the stateful counts.
DEFAULT_WATERMARK_S = 60

DECODED_LOG = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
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


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


@contextmanager
def session_settings(spark, settings: dict[str, object]) -> Iterator[None]:
    """Use these settings of the session inside the block; its own values are restored after."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffle_partitions(spark, partitions: int | None) -> Iterator[None]:
    """Use ``partitions`` shuffle (and state) partitions for queries started inside the block.

    A streaming query copies the session's settings when it starts and its
    first checkpoint fixes the number of state partitions, so the setting is
    only needed while starting; the session's own value is restored after.
    """
    with session_settings(spark, {} if partitions is None else {"spark.sql.shuffle.partitions": int(partitions)}):
        yield


def _start(writer, df: DataFrame, trigger: dict | None, partitions: int | None) -> StreamingQuery:
    with shuffle_partitions(df.sparkSession, partitions):
        return _trigger(writer, trigger).start()


def with_clock(readings: DataFrame, clock: str = "event") -> DataFrame:
    """Event time as sent (``"event"``), or the time each micro-batch runs (``"processing"``)."""
    if clock == "event":
        return readings
    if clock == "processing":
        return readings.withColumn("ts_ms", F.unix_millis(F.current_timestamp()))
    raise ValueError(f"clock must be 'event' or 'processing', not {clock!r}")


def slots_stream(
    readings: DataFrame,
    idle_s: int = VEHICLE_IDLE_S,
    order: Sequence[str] = READING_ORDER,
    watermark_s: int | None = DEFAULT_WATERMARK_S,
) -> DataFrame:
    """What is known of each vehicle's slot, one idle period long, that a trigger brings readings of (run in update mode).

    ``first`` is the first reading of the slot and ``before_ms`` the vehicle's last bucket of the slot before. Only the first can be new,
    and these two tell whether it is. Tasks reduce their readings to that before the shuffle, so a vehicle that sends
    a third of all readings reaches its state as one row per task, and a trigger touches no other vehicle's state.
    """
    own = [c for c in order if c != "ts_ms"]
    columns = ["ts_ms", *own, *[c for c in readings.columns if c not in order]]
    bucket = bucket_ms("ts_ms", BATCH_INTERVAL_S)
    seen = readings.select(F.struct(*columns).alias("first"), "vehicle_id", bucket.alias("bucket"), F.explode(F.array(F.lit(0), F.lit(int(idle_s) * 1000))).alias("ahead"))
    seen = seen.withColumn("at", F.timestamp_millis(F.col("bucket") + F.col("ahead")))
    if watermark_s is not None:
        # Wider by the idle period that ``at`` can be ahead, and by two buckets, as Spark also drops rows that lie exactly on the watermark.
        seen = seen.withWatermark("at", f"{int(watermark_s) + int(idle_s) + 2 * BATCH_INTERVAL_S} seconds")
    slots = seen.groupBy("vehicle_id", F.window("at", f"{int(idle_s)} seconds").alias("slot")).agg(
        F.min(F.when(F.col("ahead") == 0, F.col("first"))).alias("first"), F.max(F.when(F.col("ahead") > 0, F.col("bucket"))).alias("before_ms")
    )
    return slots.filter("first is not null").select("vehicle_id", F.col("slot.start").alias("slot_ts"), "first", "before_ms")


def poi_stream(readings: DataFrame, ttl_s: int = POI_TTL_S, **point) -> DataFrame:
    """POI rows of a reading stream, stateless, each with ``expires_at``."""
    return with_expiry(poi_hits(readings, **point), "timestamp", ttl_s)


def poi_multi_stream(readings: DataFrame, pois: DataFrame) -> DataFrame:
    """Rows of a reading stream matched against a static fence table."""
    return match_pois(readings, pois)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a parquet table with Spark's exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", path)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    return _start(w, df, trigger, partitions)


def start_table_sink(
    df: DataFrame,
    write: str | Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write a stream to a store table, one idempotent attempt per micro-batch write; ``write`` is its path or a function."""
    w = df.writeStream.foreachBatch(batch_writer(write) if isinstance(write, str) else write)
    w = w.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    return _start(w, df, trigger, partitions)
