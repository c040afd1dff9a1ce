"""Properties of the operators: order and partitioning do not matter, hot keys and copies are exact."""

import random

from compare import rows
from conftest import tables_dir
from drive import T0_MS
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadwatch.functions.time import with_batch_time
from roadwatch.operators.expand import repeat_rows
from roadwatch.operators.sightings import (
    dedup_per_batch,
    first_sightings,
    seen_flags,
)
from roadwatch.operators.tables import live_rows, live_rows_at
from roadwatch.plans import traffic
from roadwatch.plans.stores import POI_WRITE_COLUMNS, POI_WRITE_KEY, POI_WRITE_ORDER
from roadwatch.schema import READINGS
from roadwatch.sources.tables import read_poi_writes, read_readings


def _brute_new(readings):
    """New readings by definition: per vehicle in (ts_ms, seq) order, a gap over an hour between buckets."""
    by_vehicle = {}
    for r in readings:
        by_vehicle.setdefault(r[1], []).append(r)
    new = []
    for rs in by_vehicle.values():
        prev = None
        for r in sorted(rs, key=lambda x: (x[6], x[0])):
            b = r[6] - r[6] % 5000
            if prev is None or b - prev > 3_600_000:
                new.append(r[0])
            prev = b
    return sorted(new)


gaps = st.sampled_from([0, 1, 4_999, 5_000, 3_595_000, 3_600_000, 3_600_001, 3_605_000, 7_300_000])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("ABC"), gaps), min_size=1, max_size=25))
def test_sightings_equal_the_definition(spark, steps):
    clock = {v: T0_MS for v in "ABC"}
    data = []
    for seq, (v, gap) in enumerate(steps):
        clock[v] += gap
        data.append((seq, v, "Bus", "Route-1", "-96.5", "34.0", clock[v], 1.0, 1.0))
    random.Random(len(data)).shuffle(data)
    df = spark.createDataFrame(data, READINGS)
    got = sorted(r.seq for r in first_sightings(df).collect())
    assert got == _brute_new(data)


def test_idle_slots_agree_with_one_window_per_vehicle(spark):
    r = with_batch_time(read_readings(spark, tables_dir("sf0.001")))
    buckets = dedup_per_batch(r, columns=["vehicle_id", "batch_ts"])
    flagged = first_sightings(r).select("vehicle_id", "batch_ts")
    w = Window.partitionBy("vehicle_id").orderBy("batch_ts")
    b = F.unix_millis("batch_ts")
    direct = buckets.withColumn("gap", b - F.lag(b).over(w)).filter(
        F.col("gap").isNull() | (F.col("gap") > 3_600_000)
    ).select("vehicle_id", "batch_ts")
    assert rows(flagged.toPandas()) == rows(direct.toPandas())


def test_results_ignore_input_order_and_partitioning(spark):
    r = read_readings(spark, tables_dir("sf0.001"))
    shuffled = r.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    a = traffic.total_traffic(r).toPandas()
    b = traffic.total_traffic(shuffled).toPandas()
    assert rows(a) == rows(b)


def test_window_counts_sum_to_first_sightings(spark):
    r = read_readings(spark, tables_dir("sf0.001"))
    total = traffic.window_traffic(r).agg(F.sum("totalcount")).first()[0]
    assert total == first_sightings(r).count()


def test_a_larger_radius_never_loses_a_hit(spark):
    r = read_readings(spark, tables_dir("sf0.001"))
    small = traffic.poi_traffic(r, radius_km=30.0)
    large = traffic.poi_traffic(r, radius_km=45.0)
    assert small.exceptAll(large).count() == 0
    assert large.count() >= small.count()


def test_repeat_rows_splits_large_counts_exactly(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    out = repeat_rows(df, "n", spread=["k"], chunk=3).collect()
    got = {k: sorted(r["_copy"] for r in out if r.k == k) for k in "abcd"}
    assert got == {"a": list(range(10)), "b": [0], "c": [], "d": list(range(7))}


def test_copies_of_a_hot_reading_flag_exactly_one_as_new(spark):
    # A made-up unit delivering the same reading 40 times, plus a hot id reporting every second.
    base = (1, "VEH-0000000", "Bus", "Route-1", "-96.5", "34.0", T0_MS, 1.0, 1.0)
    hot = [
        (100 + i, "VEH-0000000", "Bus", "Route-1", "-96.5", "34.0", T0_MS + 1000 * i, 1.0, 1.0)
        for i in range(1, 30)
    ]
    df = spark.createDataFrame([base] * 40 + hot, READINGS)
    flags = seen_flags(df)
    assert flags.count() == 40 + len(hot)
    assert flags.filter(~F.col("seen")).count() == 1
    assert flags.filter(~F.col("seen")).first().seq == 1


def test_live_rows_at_a_table_of_instants_equals_the_hourly_grid(spark):
    writes = read_poi_writes(spark, tables_dir("sf0.001"))
    grid = live_rows(writes, "written_at", POI_WRITE_KEY, POI_WRITE_ORDER, columns=POI_WRITE_COLUMNS)
    hours = spark.sql(
        "SELECT explode(sequence(timestamp'2026-03-01 00:00:00', timestamp'2026-03-11 00:00:00', "
        "interval 1 hour)) AS as_of"
    )
    ranged = live_rows_at(
        writes, hours, "written_at", POI_WRITE_KEY, POI_WRITE_ORDER, columns=POI_WRITE_COLUMNS
    )
    assert rows(ranged.toPandas()) == rows(grid.toPandas())


def test_poi_visits_equal_a_brute_force_walk(spark):
    from roadwatch.sources.tables import read_pois

    folder = tables_dir("sf0.001")
    readings, pois = read_readings(spark, folder), read_pois(spark, folder)
    hits = traffic.poi_traffic_multi(readings, pois).collect()
    by_pair = {}
    for h in hits:
        by_pair.setdefault((h.poi_id, h.vehicleid), []).append(h.timestamp)
    want = []
    for (poi, vid), times in by_pair.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 120:
                want.append((poi, vid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.append((poi, vid, start, prev, n))
    got = traffic.poi_visits(readings, pois).collect()
    assert sorted((r.poi_id, r.vehicleid, r.visit_start, r.visit_end, r.hits) for r in got) == sorted(want)
    assert all(r.dwell_s == int((r.visit_end - r.visit_start).total_seconds()) for r in got)


def test_key_spellings_account_for_every_reading(spark):
    from roadwatch.plans.quality import key_spellings

    # Made-up spellings: case and space variants, an unknown word and nulls.
    data = [
        (1, "V1", "Bus", "Route-1", "-96.5", "34.0", T0_MS, 1.0, 1.0),
        (2, "V1", "bus ", "Route-1 ", "-96.5", "34.0", T0_MS, 1.0, 1.0),
        (3, "V2", "Hovercraft", None, "-96.5", "34.0", T0_MS, 1.0, 1.0),
        (4, "V3", None, "route-7", "-96.5", "34.0", T0_MS, 1.0, 1.0),
    ]
    out = {(r.field, r.value): r for r in key_spellings(spark.createDataFrame(data, READINGS)).collect()}
    assert out[("vehicle_type", "bus ")].canonical == "Bus" and out[("vehicle_type", "bus ")].known
    assert not out[("vehicle_type", "Hovercraft")].known
    assert not out[("vehicle_type", None)].known
    assert out[("route_id", "Route-1 ")].known and not out[("route_id", "route-7")].known
    assert sum(r.readings for r in out.values()) == 2 * len(data)
