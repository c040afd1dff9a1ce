"""Stream equals batch, across triggers, stops and replayed micro-batches."""

import pytest
from compare import rows
from conftest import tables_dir
from drive import DRIVE, drive_df
from pyspark.sql import functions as F

from roadwatch.plans import traffic
from roadwatch.schema import READINGS
from roadwatch.sources import avro
from roadwatch.sources.tables import read_readings
from roadwatch.streaming import jobs as stream_jobs
from roadwatch.streaming.sinks import batch_writer, read_batches
from roadwatch.streaming.tables import current_sightings
from roadwatch.streaming.workdir import new_run_dir


def _same(a, b):
    assert rows(a.toPandas()) == rows(b.toPandas())


def test_drive_through_the_stream_in_several_triggers(spark):
    readings = drive_df(spark)
    paths = stream_jobs.replay_counts(
        spark, readings, "drive", ("total_traffic", "window_traffic"), slices=5
    )
    _same(stream_jobs.count_rows_by_key(spark, paths["total_traffic"]), traffic.total_traffic(readings))
    _same(stream_jobs.count_rows_by_key(spark, paths["window_traffic"]), traffic.window_traffic(readings))
    staged = current_sightings(spark, paths["first_sightings"], READINGS)
    assert sorted(r.seq for r in staged.collect()) == [1, 3, 4, 5, 8, 9, 11]


def test_resume_after_a_stop_keeps_vehicle_and_total_state(spark):
    # The made-up drive repeated a day later, so state must carry across the stop.
    later = [(s + 100, t + 86400, *rest) for s, t, *rest in DRIVE]
    readings = drive_df(spark, DRIVE + later)
    paths = stream_jobs.replay_counts(
        spark, readings, "drive-restart", ("total_traffic",), slices=6
    )
    _same(stream_jobs.count_rows_by_key(spark, paths["total_traffic"]), traffic.total_traffic(readings))


def test_tasks_of_a_replay_read_few_rows_however_long_a_slice_is(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    # Readings made up for the test.
    readings = spark.range(50_000).select(F.col("id").alias("seq"), F.col("id").alias("ts_ms"))
    replay = stream_jobs.HistoryReplay(readings, new_run_dir(spark, "long") + "/readings", F.col("seq"), 2, file_rows=1000)
    for _ in replay.phases():
        landed = spark.read.schema(readings.schema).parquet(replay.folder)
        per_task = landed.groupBy(F.spark_partition_id()).count()
        assert per_task.agg(F.max("count")).first()[0] <= 2000
    _same(landed, readings)
    assert spark.conf.get(setting) == before


def test_current_store_equals_last_write_per_key(spark):
    readings = read_readings(spark, tables_dir("sf0.001"))
    paths = stream_jobs.replay_counts(spark, readings, "current", ("total_traffic",), slices=3)
    _same(
        stream_jobs.count_rows_current(spark, paths["total_traffic"]),
        traffic.current_counts(traffic.total_traffic(readings)),
    )


def test_a_replayed_micro_batch_leaves_the_table_unchanged(spark):
    table = new_run_dir(spark, "replayed") + "/t"
    write = batch_writer(table)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    write(first, 0)
    write(spark.createDataFrame([("c", 3)], "k string, v long"), 1)
    write(first, 0)
    # A process that starts later wins, whatever the clocks say.
    batch_writer(table)(first, 0)
    got = read_batches(spark, table, first.schema)
    assert sorted((r.k, r.v, r.batch_id) for r in got.collect()) == [
        ("a", 1, 0), ("b", 2, 0), ("c", 3, 1)
    ]


def test_poi_stream_writes_every_hit_once_in_any_order(spark):
    readings = read_readings(spark, tables_dir("sf0.001"))
    table = stream_jobs.replay_poi(spark, readings, "poi", slices=3)
    got = read_batches(spark, table, spark.read.parquet(table).drop("batch_id", "attempt").schema)
    _same(got.drop("batch_id", "expires_at"), traffic.poi_traffic(readings))


def _shown(writes, key):
    """What a keyed store shows after its writes, the last row per key, without rows that hold no count."""
    last = {}
    for batch in writes:
        last.update({tuple(row[k] for k in key): row.asDict() for row in batch})
    return sorted((tuple(r.values()) for r in last.values() if r.get("totalcount", 0) is not None), key=repr)


def test_live_application_equals_the_batch_jobs(spark):
    import posixpath

    from roadwatch import jobs
    from roadwatch.schema import COUNT_TABLE_KEY, MESSAGES
    from roadwatch.sources.tables import read_messages
    from roadwatch.streaming.app import STORES, start_application
    from roadwatch.streaming.sources import read_file_stream

    folder = tables_dir("sf0.001")
    run = new_run_dir(spark, "live")
    written = {name: [] for name in STORES}
    stores = {name: lambda rows, batch_id, to=written[name]: to.append(rows.collect()) for name in STORES}
    # Messages come in the order of the log, so many readings are minutes or hours late.
    replay = stream_jobs.HistoryReplay(read_messages(spark, folder), posixpath.join(run, "messages"), F.unix_millis("timestamp"), 3)
    replay.land(1)
    source = read_file_stream(spark, replay.folder, MESSAGES)
    app = start_application(spark, source, run, trigger={"processingTime": "1 second"}, stores=stores)
    try:
        app.await_caught_up()
        replay.land()
        app.await_caught_up()
    finally:
        app.stop()
    for name, batch in (("total_traffic", jobs.total_traffic_from_messages), ("window_traffic", jobs.window_traffic_from_messages)):
        expected = batch(spark, folder)
        _same(stream_jobs.count_rows_by_key(spark, app.table(name)), expected)
        assert len(written[name]) > 1
        assert _shown(written[name], COUNT_TABLE_KEY) == sorted(map(tuple, traffic.current_counts(expected).collect()), key=repr)
    hits = traffic.poi_traffic(jobs.ingest_messages(spark, folder))
    poi = stream_jobs.poi_rows(spark, app.table("poi_traffic"))
    _same(poi.drop("batch_id", "expires_at", "topic", "partition", "offset"), hits)
    shown = {r[0]: r[3] for r in _shown(written["poi_traffic"], ["vehicleid"])}
    assert shown == {r.vehicleid: r.last for r in hits.groupBy("vehicleid").agg(F.max("timestamp").alias("last")).collect()}


def test_unknown_stores_are_refused(spark):
    from roadwatch.streaming.app import start_application

    with pytest.raises(ValueError, match="total"):
        start_application(spark, None, "nowhere", stores={"total": print})


@pytest.mark.parametrize("slices", [1, 9])
def test_late_readings_correct_written_counts(spark, slices):
    # Made-up readings that arrive in the order given, some of them hours after later ones, and some twice.
    import random

    rng = random.Random(slices)
    rows_in_time = [(s, rng.randrange(0, 6 * 3600), f"V{rng.randrange(6)}", rng.choice(["Bus", "Truck"]), f"Route-{rng.randrange(2)}", "34.0", "-96.0") for s in range(120)]
    readings = drive_df(spark, rows_in_time + rows_in_time[::7])
    run = new_run_dir(spark, "late-counts")
    replay = stream_jobs.HistoryReplay(readings, run + "/readings", F.col("seq"), slices)
    paths = stream_jobs.default_paths(run)
    for _ in replay.phases():
        landed = stream_jobs.read_file_stream(spark, replay.folder)
        with stream_jobs.Q.shuffle_partitions(spark, 4):
            stream_jobs._count_phase(spark, landed, paths, run + "/checkpoints", ("total_traffic", "window_traffic"), "event", (60, 60), None)
        so_far = spark.read.schema(readings.schema).parquet(replay.folder)
        _same(stream_jobs.count_rows_by_key(spark, paths["total_traffic"]), traffic.total_traffic(so_far))
        _same(stream_jobs.count_rows_by_key(spark, paths["window_traffic"]), traffic.window_traffic(so_far))


def test_a_late_reading_changes_only_what_follows_from_it(spark):
    # Made-up readings: B's second one comes last but is older than its first; A and C stay as they are.
    made = [(1, 0, "A", "Bus", "R1", "34.0", "-96.0"), (2, 9000, "B", "Bus", "R2", "34.0", "-96.0"), (3, 9000, "C", "Bus", "R3", "34.0", "-96.0"), (4, 20000, "A", "Bus", "R1", "34.0", "-96.0")]
    late = [(5, 7300, "B", "Truck", "R2", "34.0", "-96.0")]
    run = new_run_dir(spark, "late-one")
    paths = stream_jobs.default_paths(run)
    for rows_now in (made, late):
        drive_df(spark, rows_now).write.mode("append").parquet(run + "/readings")
        landed = stream_jobs.read_file_stream(spark, run + "/readings")
        stream_jobs._count_phase(spark, landed, paths, run + "/checkpoints", ("total_traffic",), "event", (60, 60), None)
    last = spark.read.parquet(paths["first_sightings"]).filter("batch_id > 0").select("seq", "holds").collect()
    assert sorted(map(tuple, last)) == [(2, False), (5, True)]
    last = spark.read.parquet(paths["total_traffic"]).filter("batch_id > 0").select("routeid", "vehicletype", "totalcount").collect()
    assert sorted(map(tuple, last), key=repr) == [("R2", "Bus", None), ("R2", "Truck", 1)]


def test_backfill_writes_the_three_stores_idempotently(spark):
    from roadwatch.plans.backfill import backfill_stores

    readings = read_readings(spark, tables_dir("sf0.001"))
    root = new_run_dir(spark, "backfill")
    paths = backfill_stores(readings, root, batch_id=7)
    again = backfill_stores(readings, root, batch_id=7)
    assert again["total_traffic"] == paths["total_traffic"]
    _same(stream_jobs.count_rows_by_key(spark, paths["total_traffic"]), traffic.total_traffic(readings))
    _same(stream_jobs.count_rows_by_key(spark, paths["window_traffic"]), traffic.window_traffic(readings))
    poi_schema = traffic.poi_traffic_expiring(readings).schema
    poi = read_batches(spark, paths["poi_traffic"], poi_schema)
    assert poi.count() == traffic.poi_traffic(readings).count()


@pytest.mark.parametrize("slices", [1, 2, 9])
def test_readings_at_the_lateness_bound_are_counted(spark, slices):
    # Made-up readings, all of different vehicles. Arrival order is seq; B is 55 s late, C exactly 60 s and D 65 s.
    late = [(n, 1000 + 5 * n, f"A{n}", "Bus", "Route-1", "34.0", "-96.0") for n in range(9)]
    late += [(20 + n, 1040 - by, vehicle, "Bus", "Route-1", "34.0", "-96.0") for n, (vehicle, by) in enumerate([("B", 55), ("C", 60), ("D", 65)])]
    readings = drive_df(spark, late)
    paths = stream_jobs.replay_counts(spark, readings, "late", ("window_traffic",), slices=slices, arrival_order=True)
    staged = current_sightings(spark, paths["first_sightings"], READINGS)
    assert {r.vehicle_id for r in staged.collect()} == {*(f"A{n}" for n in range(9)), "B", "C"}
    dropped = read_batches(spark, paths["dropped"], stream_jobs.DROPPED)
    assert [r.vehicle_id for r in dropped.collect()] == ["D"]
    counts = stream_jobs.count_rows_by_key(spark, paths["window_traffic"])
    _same(counts, traffic.window_traffic(readings.filter("vehicle_id <> 'D'")))


def test_processing_clock_stamps_with_the_time_of_the_run(spark):
    import datetime as dt

    from roadwatch.functions.time import stamp

    out = stamp(drive_df(spark), clock="processing").select("timestamp", "recorddate").first()
    assert out.recorddate == dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def test_backfill_quarantines_failing_readings(spark):
    from roadwatch.operators.validation import failed_readings
    from roadwatch.plans.backfill import QUARANTINE, backfill_stores

    readings = read_readings(spark, tables_dir("odd"))
    paths = backfill_stores(readings, new_run_dir(spark, "quarantine"))
    expected = failed_readings(readings)
    got = read_batches(spark, paths[QUARANTINE], expected.schema).drop("batch_id")
    _same(got, expected)


def test_a_trigger_interrupted_before_its_commit_is_rewritten_idempotently(spark):
    import os
    import posixpath

    from roadwatch.streaming import queries as Q
    from roadwatch.streaming.sources import read_file_stream
    from roadwatch.streaming.tables import sightings_writer

    readings = drive_df(spark)
    # Without trailing no-data micro-batches the last batch is one that wrote rows.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        paths = stream_jobs.replay_counts(spark, readings, "crash", ("total_traffic",), slices=4)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    before = sorted(map(tuple, stream_jobs.count_rows_by_key(spark, paths["total_traffic"]).collect()))
    run = posixpath.dirname(paths["total_traffic"])
    commits = posixpath.join(run, "checkpoints", "counts", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Lose the commit of the last micro-batch (and its checksum), as if the process
    # died after writing the batch and before committing it.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(posixpath.join(commits, name)):
            os.remove(posixpath.join(commits, name))
    landed = read_file_stream(spark, posixpath.join(run, "readings"))
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        tables = {name: paths[name] for name in ("first_sightings", "total_traffic")}
        rerun = Q.start_table_sink(Q.slots_stream(landed), sightings_writer(tables), posixpath.join(run, "checkpoints", "counts"), mode="update")
        stream_jobs._run(rerun)
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert str(last) in os.listdir(commits)
    after = sorted(map(tuple, stream_jobs.count_rows_by_key(spark, paths["total_traffic"]).collect()))
    assert after == before
    attempts = spark.read.parquet(paths["total_traffic"]).filter(f"batch_id = {last}")
    assert attempts.select("attempt").distinct().count() == 2


def test_partition_setting_applies_only_while_queries_start(spark):
    from roadwatch.streaming import queries as Q

    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with Q.shuffle_partitions(spark, 3):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_a_store_is_empty_before_its_first_write_only(spark):
    schema = spark.createDataFrame([], "k string").schema
    root = new_run_dir(spark, "store")
    assert read_batches(spark, root, schema).count() == 0
    # Made-up broken store: a parquet file that is none.
    spark.createDataFrame([("no parquet",)], "value string").write.text(root)
    with pytest.raises(Exception):
        read_batches(spark, root, schema).count()


def test_message_stream_from_a_folder_decodes_like_the_batch_job(spark):
    import posixpath

    from roadwatch import jobs
    from roadwatch.sources.tables import read_messages
    from roadwatch.streaming import queries as Q
    from roadwatch.streaming.sources import read_message_stream

    folder = tables_dir("sf0.001")
    run = new_run_dir(spark, "messages")
    replay = stream_jobs.HistoryReplay(
        read_messages(spark, folder), posixpath.join(run, "messages"), F.unix_millis("timestamp"), 2
    )
    replay.land()
    source = read_message_stream(spark, replay.folder, fmt="parquet", maxFilesPerTrigger="1")
    log = posixpath.join(run, "decoded")
    stream_jobs._run(Q.start_file_sink(avro.decoded_log(source), log, posixpath.join(run, "chk")))
    _same(stream_jobs.landed_from_log(spark, log), jobs.ingest_messages(spark, folder))
    _same(stream_jobs.quarantine_from_log(spark, log), jobs.message_quarantine(spark, folder))


@pytest.mark.parametrize("slices", [1, 4, 12])
def test_no_message_is_lost_whatever_the_trigger_size(spark, slices):
    """Every position is landed or quarantined, and the stores hold what the batch jobs count."""
    from roadwatch import jobs

    folder = tables_dir("sf0.001")
    got = {r.target: r["rows"] for r in stream_jobs.traffic_app(spark, folder, slices=slices).collect()}
    assert got["total_traffic"] == jobs.total_traffic_from_messages(spark, folder).count()
    assert got["window_traffic"] == jobs.window_traffic_from_messages(spark, folder).count()
    assert got["poi_traffic"] == jobs.poi_traffic_from_messages(spark, folder).count()


def test_each_message_is_decoded_once(spark, monkeypatch, tmp_path):
    import pyarrow as pa

    from roadwatch import jobs
    from roadwatch.sources.tables import read_messages

    seen, decode, schema = str(tmp_path / "decoded"), avro.decode_records, avro._DECODED

    def counted(bodies: pa.Array) -> pa.Array:
        with open(seen, "a") as log:
            log.write(f"{len(bodies) - bodies.null_count}\n")
        return decode(bodies)

    folder = tables_dir("sf0.001")
    framed = read_messages(spark, folder).filter(avro.frame_problem(F.col("value")).isNull()).count()
    monkeypatch.setattr(avro, "_decode_bodies", F.arrow_udf(counted, schema).asNondeterministic())
    for times, run in enumerate((jobs.ingest_messages, stream_jobs.traffic_app), 1):
        run(spark, folder).collect()
        with open(seen) as log:
            assert sum(map(int, log)) == times * framed


@pytest.mark.parametrize(
    "stream, batch",
    [
        (stream_jobs.stream_poi_traffic_multi, "poi_traffic_multi"),
        (stream_jobs.stream_window_traffic_sliding, "window_traffic_sliding"),
        (stream_jobs.stream_window_traffic_current, "window_traffic_current"),
        (stream_jobs.restart_window_traffic, "window_traffic"),
        (stream_jobs.restart_ingest_messages, "ingest_messages"),
    ],
)
def test_streams_that_stop_and_resume_give_the_batch_result(spark, stream, batch):
    from roadwatch import jobs

    folder = tables_dir("sf0.001")
    _same(stream(spark, folder), getattr(jobs, batch)(spark, folder))


def test_processing_clock_counts_every_vehicle_as_it_comes(spark):
    folder = tables_dir("sf0.001")
    counts = stream_jobs.processing_clock_traffic(spark, folder)
    vehicles = read_readings(spark, folder).select("vehicle_id").distinct().count()
    assert counts.agg(F.sum("totalcount")).first()[0] == vehicles
