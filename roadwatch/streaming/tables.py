"""Writers that keep the application's tables right while readings arrive in any order.

Every table is kept as files, partitioned by the hour of its rows, and so that the last write of a row holds;
a null count removes a row. A trigger reads and writes only the hours from the earliest change on. A
keyed database can be kept up to date as well: it gets the rows that its keys should show after each trigger.

First sightings are the source of both count tables. A trigger tells which vehicles' slots it brought readings of
(``roadwatch.streaming.queries.slots_stream``). Where that changes what is new, the old sighting is taken back,
the right one added, and the counts of the routes and types concerned are made anew from there on.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.time import bucket_ms, bucket_ts
from roadwatch.operators.counts import COUNT_KEYS, batch_counts, running_totals, to_count_rows, window_counts
from roadwatch.operators.sequences import over_gap
from roadwatch.operators.tables import latest_by_key
from roadwatch.plans.lateness import count_corrections
from roadwatch.schema import COUNT_TABLE_KEY, POI_TABLE_COLUMNS, POI_TABLE_KEY, TOTAL_IDLE_S, VEHICLE_IDLE_S, WINDOW_LENGTH_S, WINDOW_SLIDE_S
from roadwatch.streaming.sinks import BATCH_ID, batch_writer, hour_of, read_batches

Writer = Callable[[DataFrame, int], None]

COUNT_ROWS = T.StructType(
    [
        T.StructField("routeid", T.StringType()),
        T.StructField("vehicletype", T.StringType()),
        T.StructField("totalcount", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("recorddate", T.StringType()),
    ]
)
# What a table of first sightings adds to the readings' columns: the vehicle's slot, and whether the sighting holds.
SLOT, HOLDS = "slot_ts", "holds"


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(and_, (left[key].eqNullSafe(right[f"_{key}"]) for key in keys))


def _of_touched(rows: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` of the keys in ``touched``, with its other columns."""
    renamed = touched.select(*(F.col(c).alias(f"_{c}") if c in keys else F.col(c) for c in touched.columns))
    return rows.join(renamed, _same(rows, renamed, keys)).drop(*(f"_{key}" for key in keys))


def _first_hour(rows: DataFrame, ts: str) -> int | None:
    return rows.agg(F.min(hour_of(ts))).first()[0]


def kept(write: Callable[[DataFrame, int], None]) -> Writer:
    """``write``, with the micro-batch computed only once however often it is used; empty ones are left out."""

    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()

    return once


def count_writer(path: str, store: Writer | None = None, hours: int = 1) -> Writer:
    """Writes changed count rows to the table at ``path``, and what its keys then show to ``store``."""
    write_rows = batch_writer(path, hour_of("timestamp", hours))
    if store is None:
        return write_rows

    def write(rows: DataFrame, batch_id: int) -> None:
        write_rows(rows, batch_id)
        hour = _first_hour(rows, "timestamp")
        written = read_batches(rows.sparkSession, path, COUNT_ROWS, hour - hour % 24).filter(F.col(BATCH_ID) <= batch_id)
        written = latest_by_key(written, ["routeid", "vehicletype", "timestamp"], [BATCH_ID])
        touched = rows.select(*COUNT_TABLE_KEY).distinct()
        # Rows that hold a count win over removed ones, whatever their time.
        order = ["_holds", "timestamp"]
        shown = _of_touched(written.withColumn("_holds", F.col("totalcount").isNotNull()), touched, COUNT_TABLE_KEY)
        store(latest_by_key(shown, COUNT_TABLE_KEY, order, COUNT_ROWS.fieldNames()), batch_id)

    return kept(write)


def sighting_schema(readings: T.StructType) -> T.StructType:
    """Columns of a table of first sightings of readings with these columns."""
    added = [T.StructField("batch_ts", T.TimestampType()), T.StructField(SLOT, T.TimestampType()), T.StructField(HOLDS, T.BooleanType())]
    return T.StructType([*readings.fields, *added])


def current_sightings(spark: SparkSession, path: str, readings: T.StructType, since_hour: int | None = None, before: int | None = None) -> DataFrame:
    """The first sightings that hold, from ``since_hour`` on; ``before`` leaves out that batch and later ones."""
    rows = read_batches(spark, path, sighting_schema(readings), since_hour)
    if before is not None:
        rows = rows.filter(F.col(BATCH_ID) < before)
    return latest_by_key(rows, ["vehicle_id", SLOT], [BATCH_ID, HOLDS]).filter(HOLDS).drop(HOLDS, BATCH_ID)


def sightings_writer(
    tables: dict[str, str],
    idle_s: int = VEHICLE_IDLE_S,
    window: tuple[int, int] = (WINDOW_LENGTH_S, WINDOW_SLIDE_S),
    stores: dict[str, Writer] | None = None,
    hours: int = 1,
) -> Writer:
    """Keeps ``first_sightings``, and those of ``total_traffic`` and ``window_traffic`` that ``tables`` names, from the slots that each trigger touched.

    A folder of a table holds ``hours`` hours. Triggers that bring days of history at once are faster with longer ones.
    """
    stores = stores or {}
    write_sightings = batch_writer(tables["first_sightings"], hour_of("batch_ts", hours))
    writers = {
        name: (count_writer(tables[name], stores.get(name), hours), changed)
        for name, changed in (("total_traffic", _changed_totals), ("window_traffic", partial(_changed_windows, window=window)))
        if name in tables
    }

    def write(slots: DataFrame, batch_id: int) -> None:
        spark, readings = slots.sparkSession, slots.schema["first"].dataType
        hour = _first_hour(slots, SLOT)
        old = current_sightings(spark, tables["first_sightings"], readings, hour, batch_id)
        write_sightings(_sighting_changes(slots, old, readings, idle_s), batch_id)
        changes = read_batches(spark, tables["first_sightings"], sighting_schema(readings), hour).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)
        hour = _first_hour(changes, "batch_ts")
        if hour is None:
            return

        def known(back_s: int) -> DataFrame:
            return current_sightings(spark, tables["first_sightings"], readings, hour - -(-back_s // 3600))

        for name, (write_rows, changed) in writers.items():
            write_rows(changed(changes, known, tables[name], hour, batch_id), batch_id)

    # Spark cannot keep a table that is sorted by columns which it lacks, as these slots are; dealing them anew ends that.
    return lambda slots, batch_id: kept(write)(slots.repartition("vehicle_id"), batch_id)


def _sighting_changes(slots: DataFrame, old: DataFrame, readings: T.StructType, idle_s: int) -> DataFrame:
    """Sightings of these slots that no longer hold, and those that now do."""
    old = old.select(F.col("vehicle_id").alias("_vehicle"), F.col(SLOT).alias("_slot"), F.struct(*readings.fieldNames()).alias("was"))
    new = over_gap(bucket_ms("first.ts_ms"), F.col("before_ms"), idle_s)
    same = F.col("vehicle_id").eqNullSafe(F.col("_vehicle")) & (F.col(SLOT) == F.col("_slot"))
    both = slots.withColumn("now", F.when(new, F.col("first"))).join(old, same, "left").filter(~F.col("now").eqNullSafe(F.col("was")))
    sides = F.array(F.struct(F.col("was").alias("row"), F.lit(False).alias(HOLDS)), F.struct(F.col("now").alias("row"), F.lit(True).alias(HOLDS)))
    changes = both.select(SLOT, F.inline(sides)).filter("row is not null").select("row.*", SLOT, HOLDS)
    return changes.withColumn("batch_ts", bucket_ts("ts_ms"))


def _changed_totals(changes: DataFrame, known: Callable[[int], DataFrame], path: str, hour: int, batch_id: int, idle_s: int = TOTAL_IDLE_S) -> DataFrame:
    """Running totals that differ from those at ``path``.

    They are summed again from the earliest bucket that changed, for the routes and types that changed, on top of the total before it.
    """
    touched = changes.groupBy(*COUNT_KEYS).agg(F.min("batch_ts").alias("_from"))
    counts = batch_counts(_of_touched(known(0), touched, COUNT_KEYS).filter("batch_ts >= _from"))

    # A total can only come from an idle period back, as it restarts after one.
    written = read_batches(changes.sparkSession, path, COUNT_ROWS, hour - -(-idle_s // 3600)).filter(F.col(BATCH_ID) < batch_id)
    written = latest_by_key(written, ["routeid", "vehicletype", "timestamp"], [BATCH_ID], COUNT_ROWS.fieldNames()).filter("totalcount is not null")
    totals = written.select(*(F.col(c).alias(name) for c, name in zip(written.columns, [*COUNT_KEYS, "new_vehicles", "batch_ts"])))
    totals = _of_touched(totals, touched, COUNT_KEYS)
    before = latest_by_key(totals.filter("batch_ts < _from"), COUNT_KEYS, ["batch_ts"], counts.columns)

    new = _of_touched(running_totals(before.unionByName(counts), idle_s=idle_s), touched, COUNT_KEYS).filter("batch_ts >= _from")
    target = F.lit("total_traffic").alias("target")
    new = to_count_rows(new, count="total", ts="batch_ts").select(target, "*")
    old = to_count_rows(totals.filter("batch_ts >= _from"), count="new_vehicles", ts="batch_ts").select(target, "*")
    return count_corrections(old, new).withColumnRenamed("new_count", "totalcount").select(*COUNT_ROWS.fieldNames())


def _changed_windows(changes: DataFrame, known: Callable[[int], DataFrame], path: str, hour: int, batch_id: int, window: tuple[int, int]) -> DataFrame:
    """The counts of all windows that hold a changed sighting; null where none is left."""
    touched = window_counts(changes, length_s=window[0], slide_s=window[1]).drop("count", "window_start")
    counts = window_counts(_of_touched(known(window[0]), touched.select(*COUNT_KEYS).distinct(), COUNT_KEYS), length_s=window[0], slide_s=window[1])
    keys = [*COUNT_KEYS, "window_end"]
    counts = counts.select(*(F.col(key).alias(f"_{key}") for key in keys), "count")
    return to_count_rows(touched.join(counts, _same(touched, counts, keys), "left"), count="count", ts="window_end")


def poi_writer(path: str, store: Writer | None = None, order: Sequence[str] = (), hours: int = 1) -> Writer:
    """Writes POI hits to the table at ``path``, and each vehicle's latest one to ``store`` unless a later one is there."""
    write_rows = batch_writer(path, hour_of("timestamp", hours))
    if store is None:
        return write_rows

    def write(hits: DataFrame, batch_id: int) -> None:
        write_rows(hits, batch_id)
        schema = T.StructType([hits.schema[c] for c in [*POI_TABLE_COLUMNS, *order]])
        written = read_batches(hits.sparkSession, path, schema, _first_hour(hits, "timestamp")).filter(F.col(BATCH_ID) <= batch_id)
        shown = _of_touched(written, hits.select(*POI_TABLE_KEY).distinct(), POI_TABLE_KEY)
        latest = latest_by_key(shown, POI_TABLE_KEY, ["timestamp", *order, BATCH_ID])
        store(latest.filter(F.col(BATCH_ID) == batch_id).select(*POI_TABLE_COLUMNS), batch_id)

    return kept(write)


def default_paths(root: str) -> dict[str, str]:
    """Folder of each table that the application keeps below ``root``."""
    return {name: posixpath.join(root, name) for name in ("decoded", "first_sightings", "total_traffic", "window_traffic", "poi_traffic")}
