"""Hand-worked expectations on a small drive: dedup, sightings, totals, windows, POI hits, expiry."""

from drive import drive_df, seconds
from pyspark.sql import functions as F

from roadwatch.functions.time import with_batch_time
from roadwatch.operators.sightings import dedup_per_batch, first_sightings, seen_flags
from roadwatch.operators.tables import live_rows
from roadwatch.plans import traffic


def test_batch_dedup_drops_only_the_in_batch_repeat(spark):
    out = dedup_per_batch(with_batch_time(drive_df(spark)))
    assert sorted(r.seq for r in out.collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_first_sightings_follow_the_idle_hour(spark):
    out = first_sightings(drive_df(spark))
    assert sorted(r.seq for r in out.collect()) == [1, 3, 4, 5, 8, 9, 11]


def test_seen_flags_cover_every_reading(spark):
    out = {r.seq: r.seen for r in seen_flags(drive_df(spark)).collect()}
    assert out == {
        1: False, 2: True, 3: False, 4: False, 5: False, 6: True,
        7: True, 8: False, 9: False, 10: True, 11: False,
    }


def test_running_totals_restart_only_after_more_than_an_hour(spark):
    out = traffic.total_traffic(drive_df(spark)).collect()
    got = sorted((r.vehicletype, seconds(r.timestamp), r.totalcount) for r in out)
    assert got == sorted(
        [("Bus", 0, 2), ("Truck", 55, 1), ("Bus", 60, 3), ("Bus", 3660, 4),
         ("Truck", 3660, 1), ("Bus", 9605, 1)]
    )
    assert {r.routeid for r in out} == {"Route-1"}
    assert {r.recorddate for r in out} == {"2024-01-01"}


def test_totals_without_restart_keep_growing(spark):
    out = traffic.total_traffic(drive_df(spark), total_idle_s=None).collect()
    got = sorted((r.vehicletype, seconds(r.timestamp), r.totalcount) for r in out)
    assert ("Bus", 9605, 5) in got and ("Truck", 3660, 2) in got


def test_tumbling_windows_are_stamped_with_their_end(spark):
    out = traffic.window_traffic(drive_df(spark)).collect()
    got = sorted((r.vehicletype, seconds(r.timestamp) - 60, r.totalcount) for r in out)
    assert got == sorted(
        [("Bus", 0, 2), ("Truck", 0, 1), ("Bus", 60, 1), ("Bus", 3660, 1),
         ("Truck", 3660, 1), ("Bus", 9600, 1)]
    )


def test_sliding_windows_hold_each_sighting_three_times(spark):
    out = traffic.window_traffic(drive_df(spark), length_s=30, slide_s=10)
    total = out.agg(F.sum("totalcount")).first()[0]
    assert total == 3 * first_sightings(drive_df(spark)).count()


def test_poi_hits_include_the_inside_edge_and_repeats(spark):
    out = traffic.poi_traffic(drive_df(spark)).collect()
    got = sorted((r.vehicleid, round(r.distance, 6)) for r in out)
    assert got == [("A", 0.0), ("A", 29.995943), ("C", 27.101509)]


def test_poi_filter_by_route_and_type(spark):
    out = traffic.poi_traffic_route_type(drive_df(spark)).collect()
    assert [(r.vehicleid, round(r.distance, 6)) for r in out] == [("A", 0.0)]


def test_poi_rows_expire_after_their_lifetime(spark):
    hits = traffic.poi_hits(drive_df(spark), keep=("ts_ms", "seq"))
    live = live_rows(hits, "timestamp", ["vehicleid"], ["ts_ms", "seq"], ttl_s=120, every_s=1)
    live = live.select(F.col("as_of"), "seq", "vehicleid") if "seq" in live.columns else live
    rows = live.collect()
    at = {}
    for r in rows:
        at.setdefault(seconds(r.as_of), set()).add(r.vehicleid)
    assert at.get(119) == {"A", "C"}
    assert at.get(120) == {"C"}
    assert 175 not in at


def test_latest_hit_per_vehicle(spark):
    out = traffic.poi_traffic_current(drive_df(spark)).collect()
    got = sorted((r.vehicleid, round(r.distance, 6)) for r in out)
    assert got == [("A", 29.995943), ("C", 27.101509)]
