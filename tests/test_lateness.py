"""Late readings are the same whatever the trigger sizes, and corrections bring the count tables up to date."""

import random

import pytest
from compare import rows
from conftest import tables_dir
from drive import drive_df

from roadwatch.plans import traffic
from roadwatch.plans.lateness import late_readings, on_time_readings, with_lateness
from roadwatch.sources.avro import decode_readings
from roadwatch.sources.tables import read_readings
from roadwatch.streaming import jobs as stream_jobs


def _made_up(seqs, seed=7):
    draw = random.Random(seed)
    return [(s, draw.randrange(0, 900), f"V{draw.randrange(5)}", "Bus", "Route-1", "34.0", "-96.0") for s in seqs]


@pytest.mark.parametrize("newest_s", [None, 600])
def test_lateness_equals_a_walk_through_the_arrivals(spark, newest_s):
    # Made-up readings whose sequence numbers lie in several blocks and blocks of blocks, one of them delivered twice.
    arrivals = _made_up([0, 1, 2, 65535, 65536, 65540, 131072, 1 << 33, (1 << 33) + 1, 1 << 49, (1 << 62) + 3])
    start = drive_df(spark, arrivals[:1]).first()["ts_ms"] - 1000 * arrivals[0][1]
    found = with_lateness(drive_df(spark, [*arrivals, arrivals[4]]), None if newest_s is None else start + 1000 * newest_s)
    newest, expected = newest_s, {}
    for seq, t, *_ in arrivals:
        bucket = t - t % 5
        expected[seq] = None if newest is None else newest - bucket
        newest = bucket if newest is None else max(newest, bucket)
    assert {r.seq: r.late_s for r in found.collect()} == expected
    late = [r.seq for r in late_readings(found).collect()]
    kept = {r.seq for r in on_time_readings(found).collect()}
    assert sorted(late) == sorted(s for s, by in expected.items() if by is not None and by > 60)
    assert kept == set(expected) - set(late)


def test_trigger_sizes_do_not_change_what_is_dropped(spark):
    folder = tables_dir("sf0.001")
    one, many = (stream_jobs.stream_late_traffic_dropped(spark, folder, slices=n).toPandas() for n in (1, 9))
    assert len(one) and rows(one) == rows(many)


def test_telling_late_readings_uses_all_shuffle_partitions(spark, tmp_path, monkeypatch):
    key, found = "spark.sql.shuffle.partitions", []
    monkeypatch.setattr(stream_jobs, "lateness_writer", lambda *_: lambda batch, _: found.append(batch.sparkSession.conf.get(key)))
    drive_df(spark, _made_up(range(9))).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    before = spark.conf.get(key)
    spark.conf.set(key, "37")
    try:
        stream_jobs.stream_late_traffic_dropped(spark, str(tmp_path), slices=1)
    finally:
        spark.conf.set(key, before)
    assert set(found) == {"37"}


def test_corrected_tables_hold_the_counts_of_all_readings(spark, monkeypatch):
    folder, made = tables_dir("sf0.001"), []
    monkeypatch.setattr(stream_jobs, "new_run_dir", lambda s, name, make=stream_jobs.new_run_dir: made.append(make(s, name)) or made[-1])
    corrections = stream_jobs.late_corrections(spark, folder)
    assert corrections.filter("new_count is null").count() and corrections.filter("old_count is null").count()
    readings = read_readings(spark, folder)
    for name, batch in (("total_traffic", traffic.total_traffic), ("window_traffic", traffic.window_traffic)):
        written = stream_jobs.count_rows_by_key(spark, f"{made[0]}/{name}")
        assert rows(written.toPandas()) == rows(batch(readings).toPandas())


def test_republished_readings_decode_to_the_same_readings(spark):
    folder = tables_dir("odd")
    sent = stream_jobs.republish_readings(spark, folder)
    back = decode_readings(sent.withColumnRenamed("seq", "offset"))
    complete = read_readings(spark, folder).distinct().dropna()
    assert sent.count() == complete.count()
    assert rows(back.toPandas()) == rows(complete.toPandas())
