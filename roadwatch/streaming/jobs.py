"""Streaming jobs run over landed history: replay, resume, and the whole application.

Each function takes a ``SparkSession`` and the folder of landed tables,
replays the tables through the streaming queries of
``roadwatch.streaming.queries`` (as time-ordered file slices, one per
trigger), runs them to the end of the input, and returns the resulting store
contents as a DataFrame. The work folder comes from ``spark.checkpoint.dir``;
every run takes a fresh subfolder. A slice lands only when the queries have finished
the one before; they stop then, and resume from their checkpoints, as after a restart.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.tables import one_per_key
from roadwatch.operators.validation import failed_readings
from roadwatch.plans.backfill import backfill_stores
from roadwatch.plans.lateness import count_corrections, count_rows, on_time_readings, with_lateness
from roadwatch.plans.traffic import count_sightings, current_counts
from roadwatch.schema import (
    MESSAGES,
    POI_TABLE_COLUMNS,
    READING_COLUMNS,
    READINGS,
)
from roadwatch.sources.avro import decoded_log, distinct_positions, log_quarantine, log_readings
from roadwatch.sources.avro_writer import complete, to_messages
from roadwatch.sources.tables import read_messages, read_pois, read_readings
from roadwatch.streaming import queries as Q
from roadwatch.streaming.app import POSITION, start_application
from roadwatch.streaming.lateness import ARRIVALS, DROPPED, lateness_writer
from roadwatch.streaming.sinks import BATCH_ID, batch_writer, current_rows, read_batches
from roadwatch.streaming.sources import land_slice, read_file_stream, slice_bounds, stage_slices
from roadwatch.streaming.tables import Writer, current_sightings, default_paths, sightings_writer
from roadwatch.streaming.workdir import new_run_dir

# Triggers a replay is cut into.
DEFAULT_SLICES = 4
# Hours that a folder of a replay's tables holds; a trigger brings days.
REPLAY_HOURS = 24
# Rows in a file of a replay, and bytes of files that one task reads: at most two files, as Spark counts each as 4 MB or more.
# Tasks sort the readings they read, which takes some 30 times their size on disk.
FILE_ROWS = 250_000
TASK_BYTES = 8 * 1024 * 1024

COUNT_SCHEMA = "routeid string, vehicletype string, totalcount long, timestamp timestamp, recorddate string"
POI_SCHEMA = (
    "vehicleid string, distance double, vehicletype string, timestamp timestamp, "
    "lat double, lng double, expires_at timestamp"
)
POI_MULTI_SCHEMA = (
    "poi_id string, vehicleid string, distance double, vehicletype string, "
    "timestamp timestamp, lat double, lng double"
)


def _run(query) -> None:
    """Wait for a query to reach the end of its input, then release it (checkpoint and paths)."""
    query.awaitTermination()
    query.stop()
    if query.exception() is not None:
        raise query.exception()


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _parallelism(spark: SparkSession) -> int:
    """Shuffle and state partitions for replays: one per task slot of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


class HistoryReplay:
    """Landed history cut into time slices that are appended to a stream folder on demand.

    However long a slice is, a task reads at most two files of ``file_rows`` rows of it.
    """

    def __init__(self, df: DataFrame, folder: str, order: Column, slices: int, file_rows: int = FILE_ROWS):
        self.df = df
        self.folder = folder
        self.staged = f"{folder}-staged"
        self.order = order
        self.bounds = slice_bounds(df, order, slices)
        self.count = len(self.bounds) + 1
        self.done = 0
        self.settings = {"spark.sql.files.maxRecordsPerFile": file_rows, "spark.sql.files.maxPartitionBytes": TASK_BYTES}

    def land(self, upto: int | None = None) -> None:
        """Append the slices before number ``upto`` (all by default) that have not landed yet."""
        upto = self.count if upto is None else min(upto, self.count)
        with Q.session_settings(self.df.sparkSession, self.settings):
            if self.done == 0:
                stage_slices(self.df, self.staged, self.order, self.bounds)
            for number in range(self.done, upto):
                land_slice(self.df.sparkSession, self.staged, number, self.df.schema, self.folder)
        self.done = max(self.done, upto)

    def phases(self) -> Iterator[int]:
        """Land one slice after the other, for queries that run to the end of each before the next lands."""
        while self.done < self.count:
            self.land(self.done + 1)
            with Q.session_settings(self.df.sparkSession, self.settings):
                yield self.done


def count_rows_by_key(spark: SparkSession, table: str) -> DataFrame:
    """Last write per (routeid, vehicletype, timestamp) of a count table; a null count removes the row."""
    rows = current_rows(spark, table, _schema(spark, COUNT_SCHEMA), ["routeid", "vehicletype", "timestamp"])
    return rows.filter(F.col("totalcount").isNotNull())


def count_rows_current(spark: SparkSession, table: str) -> DataFrame:
    """Current contents of a count store keyed by (routeid, recorddate, vehicletype)."""
    return current_counts(count_rows_by_key(spark, table))


def replay_counts(
    spark: SparkSession,
    readings: DataFrame,
    name: str,
    want: tuple[str, ...],
    slices: int = DEFAULT_SLICES,
    arrival_order: bool = False,
    clock: str = "event",
    window: tuple[int, int] = (60, 60),
    watermark_s: int | None = Q.DEFAULT_WATERMARK_S,
) -> dict[str, str]:
    """Replay landed readings through the sightings query and the wanted count queries.

    ``want`` names the count tables to keep (``total_traffic``, ``window_traffic``).
    With ``arrival_order``, readings over ``watermark_s`` late are set apart first and not counted.
    Returns the paths of the first sightings, the count tables and the readings set apart.
    """
    run = new_run_dir(spark, name)
    order = F.col("seq") if arrival_order else F.col("ts_ms")
    replay = HistoryReplay(readings, posixpath.join(run, "readings"), order, slices)
    paths = {
        "first_sightings": posixpath.join(run, "first_sightings"),
        "total_traffic": posixpath.join(run, "total_traffic"),
        "window_traffic": posixpath.join(run, "window_traffic"),
        "dropped": posixpath.join(run, "dropped"),
    }
    chk = posixpath.join(run, "checkpoints")
    for _ in replay.phases():
        readings_now = read_file_stream(spark, replay.folder, READINGS)
        if arrival_order:
            _lateness_phase(spark, replay, run, watermark_s)
            arrived = read_file_stream(spark, posixpath.join(run, "arrivals"), ARRIVALS)
            readings_now = on_time_readings(arrived, watermark_s).select(*READING_COLUMNS)
        with Q.shuffle_partitions(spark, _parallelism(spark)):
            _count_phase(spark, readings_now, paths, chk, want, clock, window, watermark_s)
    return paths


def _lateness_phase(spark: SparkSession, replay: HistoryReplay, run: str, bound_s: int) -> None:
    """Tell late readings from others among those that have landed since the phase before.

    This keeps no state, so its shuffles may have all of the session's partitions, and tasks stay small in long slices.
    """
    arriving = read_file_stream(spark, replay.folder, READINGS).writeStream.foreachBatch(lateness_writer(run, bound_s))
    arriving = arriving.option("checkpointLocation", posixpath.join(run, "checkpoints", "lateness"))
    _run(arriving.trigger(availableNow=True).start())


def _count_phase(
    spark: SparkSession,
    readings: DataFrame,
    paths: dict[str, str],
    chk: str,
    want: tuple[str, ...],
    clock: str,
    window: tuple[int, int],
    watermark_s: int,
) -> None:
    """Keep first sightings and the wanted count tables over what has landed so far."""
    slots = Q.slots_stream(Q.with_clock(readings, clock), watermark_s=watermark_s)
    kept = {name: path for name, path in paths.items() if name in ("first_sightings", *want)}
    _run(Q.start_table_sink(slots, sightings_writer(kept, window=window, hours=REPLAY_HOURS), posixpath.join(chk, "counts"), mode="update"))


def stream_first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sightings emitted by the reading stream and staged as a table."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_first_sightings", ())
    return current_sightings(spark, paths["first_sightings"], READINGS).select(*READING_COLUMNS, "batch_ts")


def stream_total_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals kept from the reading stream: the last write per route, type and bucket."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_total_traffic", ("total_traffic",))
    return count_rows_by_key(spark, paths["total_traffic"])


def stream_window_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts kept from the reading stream: the last write per route, type and window."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_window_traffic", ("window_traffic",))
    return count_rows_by_key(spark, paths["window_traffic"])


def stream_window_traffic_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30 s windows sliding every 10 s kept from the reading stream."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_window_traffic_sliding", ("window_traffic",), window=(30, 10)
    )
    return count_rows_by_key(spark, paths["window_traffic"])


def stream_total_traffic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total_traffic store upserted from the reading stream: last total per route, day and type."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_total_traffic_current", ("total_traffic",)
    )
    return count_rows_current(spark, paths["total_traffic"])


def stream_window_traffic_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window_traffic store upserted from the reading stream: last window per route, day and type."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_window_traffic_current", ("window_traffic",)
    )
    return count_rows_current(spark, paths["window_traffic"])


def restart_total_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals from a stream stopped midway and resumed from its checkpoints."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "restart_total_traffic", ("total_traffic",)
    )
    return count_rows_by_key(spark, paths["total_traffic"])


def restart_window_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts from a stream stopped midway and resumed from its checkpoints."""
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "restart_window_traffic", ("window_traffic",)
    )
    return count_rows_by_key(spark, paths["window_traffic"])


def stream_late_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts from readings replayed in arrival order, out of event-time order.

    Readings over 60 s behind the latest bucket that arrived before them are dropped from the
    counts (``stream_late_traffic_dropped`` lists them); within that bound counts are right in any order.
    """
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "stream_late_traffic", ("window_traffic",), arrival_order=True
    )
    return count_rows_by_key(spark, paths["window_traffic"])


def stream_late_traffic_dropped(
    spark: SparkSession, tables_dir: str, bound_s: int = Q.DEFAULT_WATERMARK_S, slices: int = DEFAULT_SLICES
) -> DataFrame:
    """Readings that a lateness bound drops from the counts, with how late each arrived."""
    run = new_run_dir(spark, "stream_late_traffic_dropped")
    replay = HistoryReplay(read_readings(spark, tables_dir), posixpath.join(run, "readings"), F.col("seq"), slices)
    for _ in replay.phases():
        _lateness_phase(spark, replay, run, bound_s)
    return read_batches(spark, posixpath.join(run, "dropped"), DROPPED).drop(BATCH_ID)


def late_corrections(spark: SparkSession, tables_dir: str, bound_s: int = Q.DEFAULT_WATERMARK_S) -> DataFrame:
    """Corrects both count tables for the readings dropped as late; returns every count changed, added or removed.

    The tables first hold the counts without late readings. The corrections follow as one more
    batch, in which a null count removes a row, so writing them again changes nothing.
    """
    run = new_run_dir(spark, "late_corrections")

    def staged(name: str, rows: DataFrame) -> DataFrame:
        path = posixpath.join(run, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    needed = read_readings(spark, tables_dir).select("seq", "vehicle_id", "vehicle_type", "route_id", "ts_ms")
    arrived = staged("arrivals", with_lateness(needed))
    old = staged("old_counts", count_rows(staged("on_time_sightings", count_sightings(on_time_readings(arrived, bound_s)))))
    new = count_rows(staged("all_sightings", count_sightings(arrived)))
    corrections = staged("corrections", count_corrections(old, new))
    corrected = corrections.withColumnRenamed("new_count", "totalcount").drop("old_count")
    for target in ("total_traffic", "window_traffic"):
        write = batch_writer(posixpath.join(run, target))
        write(old.filter(F.col("target") == target).drop("target"), 0)
        write(corrected.filter(F.col("target") == target).drop("target"), 1)
    return corrections


def republish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings as wire messages, ready to be sent to the topic and replayed; incomplete ones are quarantined."""
    run = new_run_dir(spark, "republish_readings")
    readings = one_per_key(read_readings(spark, tables_dir), ["seq"])
    messages, table = to_messages(complete(readings)), posixpath.join(run, "messages")
    batch_writer(table)(messages, 0)
    incomplete = failed_readings(read_readings(spark, tables_dir)).filter("reason = 'null_field'")
    batch_writer(posixpath.join(run, "quarantine"))(incomplete, 0)
    return read_batches(spark, table, messages.schema).drop(BATCH_ID)


def processing_clock_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts with buckets and stamps taken from the wall clock of each micro-batch.

    This is the behaviour of a deployment that ignores the readings' own
    time: results depend on when and how fast the input is processed.
    """
    paths = replay_counts(
        spark, read_readings(spark, tables_dir), "processing_clock_traffic", ("window_traffic",), clock="processing"
    )
    return count_rows_by_key(spark, paths["window_traffic"])


def replay_poi(
    spark: SparkSession,
    readings: DataFrame,
    name: str,
    pois: DataFrame | None = None,
    slices: int = DEFAULT_SLICES,
) -> str:
    """Replay landed readings in arrival order through the POI query; return the table path."""
    run = new_run_dir(spark, name)
    replay = HistoryReplay(readings, posixpath.join(run, "readings"), F.col("seq"), slices)
    table = posixpath.join(run, "poi_traffic")
    for _ in replay.phases():
        src = read_file_stream(spark, replay.folder, READINGS)
        rows = Q.poi_stream(src) if pois is None else Q.poi_multi_stream(src, pois)
        query = Q.start_table_sink(
            rows, table, posixpath.join(run, "checkpoints", "poi"), partitions=_parallelism(spark)
        )
        _run(query)
    return table


def stream_poi_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI rows written by the stateless POI stream, readings arriving in any order."""
    table = replay_poi(spark, read_readings(spark, tables_dir), "stream_poi_traffic")
    return read_batches(spark, table, _schema(spark, POI_SCHEMA)).select(*POI_TABLE_COLUMNS)


def stream_poi_traffic_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the reading stream matched against the static fence table."""
    table = replay_poi(
        spark,
        read_readings(spark, tables_dir),
        "stream_poi_traffic_multi",
        pois=read_pois(spark, tables_dir),
    )
    return read_batches(spark, table, _schema(spark, POI_MULTI_SCHEMA)).drop(BATCH_ID)


def restart_poi_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """POI rows from a stream stopped midway and resumed: every hit written once."""
    table = replay_poi(
        spark, read_readings(spark, tables_dir), "restart_poi_traffic"
    )
    return read_batches(spark, table, _schema(spark, POI_SCHEMA)).select(*POI_TABLE_COLUMNS)


def _message_replay(spark: SparkSession, tables_dir: str, run: str, slices: int = DEFAULT_SLICES) -> HistoryReplay:
    """The message table cut into slices by append time."""
    return HistoryReplay(read_messages(spark, tables_dir), posixpath.join(run, "messages"), F.unix_millis("timestamp"), slices)


def _decoded_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(Q.DECODED_LOG).parquet(log)


def landed_from_log(spark: SparkSession, log: str) -> DataFrame:
    """Landed readings of a decoded message log, one row per position."""
    return distinct_positions(log_readings(_decoded_log(spark, log)))


def quarantine_from_log(spark: SparkSession, log: str) -> DataFrame:
    """Quarantined message positions of a decoded message log, with reason and bytes."""
    return log_quarantine(_decoded_log(spark, log))


def poi_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows of a POI store; of a redelivered message's copies, one."""
    schema = _schema(spark, f"{POI_SCHEMA}, topic string, partition int, offset long")
    rows = read_batches(spark, table, schema)
    positioned = one_per_key(rows.filter("topic is not null"), list(POSITION))
    return rows.filter("topic is null").unionByName(positioned)


def store_rows(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Rows each store shows: one per key of the count stores, every write of the POI store."""
    parts = [
        count_rows_by_key(spark, tables["total_traffic"]).select(F.lit("total_traffic").alias("target")),
        count_rows_by_key(spark, tables["window_traffic"]).select(F.lit("window_traffic").alias("target")),
        poi_rows(spark, tables["poi_traffic"]).select(F.lit("poi_traffic").alias("target")),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))


def restart_ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings landed by a message stream stopped midway and resumed from its offsets."""
    run = new_run_dir(spark, "restart_ingest_messages")
    replay = _message_replay(spark, tables_dir, run)
    log = posixpath.join(run, "decoded")
    for _ in replay.phases():
        src = read_file_stream(spark, replay.folder, MESSAGES)
        ingest_chk = posixpath.join(run, "checkpoints", "ingest")
        _run(Q.start_file_sink(decoded_log(src), log, ingest_chk, partitions=_parallelism(spark)))
    return landed_from_log(spark, log)


def replay_application(
    spark: SparkSession, tables_dir: str, name: str, slices: int = DEFAULT_SLICES, stores: dict[str, Writer] | None = None
) -> dict[str, str]:
    """Replay the message log through the application, stopping and resuming after each slice; returns the paths of its tables."""
    run = new_run_dir(spark, name)
    replay = _message_replay(spark, tables_dir, run, slices)
    for _ in replay.phases():
        messages = read_file_stream(spark, replay.folder, MESSAGES)
        start_application(spark, messages, run, {"availableNow": True}, _parallelism(spark), stores, REPLAY_HOURS).stop()
    return default_paths(run)


def traffic_app(spark: SparkSession, tables_dir: str, slices: int = DEFAULT_SLICES) -> DataFrame:
    """The whole application on the message stream; returns the rows each store ends up with.

    Messages are decoded once into a log (bad ones quarantined there), first
    sightings are computed once and staged for both counts, and every query
    is checkpointed. Messages come in the order of the log, so many readings are late; the
    run stops after each slice and resumes, as after a restart.
    """
    return store_rows(spark, replay_application(spark, tables_dir, "traffic_app", slices))


def live_traffic_app(spark: SparkSession, tables_dir: str, slices: int = DEFAULT_SLICES, stores: dict[str, Writer] | None = None) -> DataFrame:
    """The rows of all three tables that the live application keeps, once it has read the whole message stream.

    Late readings have corrected the counts by then. ``stores`` may name a writer for each table, as in ``start_application``.
    """
    tables = replay_application(spark, tables_dir, "live_traffic_app", slices, stores)
    counts = [count_rows_by_key(spark, tables[name]).withColumn("target", F.lit(name)) for name in ("total_traffic", "window_traffic")]
    hits = poi_rows(spark, tables["poi_traffic"]).select(*POI_TABLE_COLUMNS).withColumn("target", F.lit("poi_traffic"))
    rows = counts[0].unionByName(counts[1]).unionByName(hits, allowMissingColumns=True)
    columns = ["target", "routeid", "vehicletype", "totalcount", "timestamp", "recorddate", "vehicleid", "distance", "lat", "lng"]
    return rows.select(*columns)


def traffic_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the three stores from landed readings; returns the rows each store ends up with.

    First sightings are computed once and shared by both counts; the stores
    are written idempotently under a fresh folder of the work root.
    """
    run = new_run_dir(spark, "traffic_backfill")
    return store_rows(spark, backfill_stores(read_readings(spark, tables_dir), run))


__all__ = [
    "landed_from_log",
    "late_corrections",
    "live_traffic_app",
    "processing_clock_traffic",
    "quarantine_from_log",
    "republish_readings",
    "restart_ingest_messages",
    "restart_poi_traffic",
    "restart_total_traffic",
    "restart_window_traffic",
    "stream_first_sightings",
    "stream_late_traffic",
    "stream_late_traffic_dropped",
    "stream_poi_traffic",
    "stream_poi_traffic_multi",
    "stream_total_traffic",
    "stream_total_traffic_current",
    "stream_window_traffic",
    "stream_window_traffic_current",
    "stream_window_traffic_sliding",
    "traffic_app",
    "traffic_backfill",
]
