"""Suggested points of interest against every candidate compared, and forecasts against a plain mean."""

import datetime as dt
import math
import random

import pytest
from conftest import tables_dir
from drive import T0_MS
from pyspark.sql import functions as F

from roadwatch import jobs
from roadwatch.functions.geo import parse_coordinates
from roadwatch.operators.sequences import with_previous
from roadwatch.plans.forecast import traffic_forecast
from roadwatch.plans.parking import parked_positions, suggested_pois
from roadwatch.schema import POIS, READINGS
from roadwatch.sources.tables import read_pois, read_readings


def km(lat1, lng1, lat2, lng2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 6371.0 * 2 * math.atan2(math.sqrt(min(a, 1)), math.sqrt(1 - min(a, 1)))


def by_hand(positions, count):
    """The points chosen one after the other, from every grid point near any position."""
    chosen = []
    for rank in range(1, count + 1):
        best = (0,)
        found = {}
        for vehicle, lat, lng in positions:
            wide = 10 if abs(lat) < 80 else 600
            for y in range(max(-9000, math.floor(lat * 100) - 5), min(9000, math.ceil(lat * 100) + 5) + 1):
                for x in range(math.floor(lng * 100) - wide, math.ceil(lng * 100) + wide + 1):
                    x = (x + 18000) % 36000 - 18000
                    if km(lat, lng, y / 100, x / 100) <= 5:
                        found.setdefault((y, x), []).append(vehicle)
        best = min(((-len(v), y, x) for (y, x), v in found.items()), default=None)
        if best is None:
            break
        lat, lng = best[1] / 100, best[2] / 100
        gone = [p for p in positions if km(p[1], p[2], lat, lng) <= 5]
        positions = [p for p in positions if p not in gone]
        chosen.append((rank, lat, lng, 5.0, len(gone), len({p[0] for p in gone})))
    return chosen


def test_suggested_points_equal_every_candidate_compared(spark):
    # Made-up vehicles that park around a few places, one of them on the antimeridian and one far north.
    rng, data = random.Random(9), []
    places = [(34.0, -96.0), (34.05, -96.05), (10.0, 179.99), (84.0, 20.0), (33.0, -97.0)]
    for seq in range(90):
        lat, lng = places[min(rng.randrange(7), 4)]
        lat, lng = lat + rng.uniform(-0.04, 0.04), lng + rng.uniform(-0.04, 0.04)
        lng = (lng + 180) % 360 - 180
        data.append((seq, f"V{seq % 30}", "Bus", "Route-1", repr(lng), repr(lat), T0_MS + 7_200_000 * seq, 1.0, 1.0))
    data += [(200, "V-none", "Bus", "Route-1", None, "34.0", T0_MS, 1.0, 1.0), (201, "V-swapped", "Bus", "Route-1", "34.0", "-96.0", T0_MS, 1.0, 1.0)]
    fences = spark.createDataFrame([("F", 33.0, -97.0, 3.0, "Route-9", "Truck")], POIS)
    readings = spark.createDataFrame(data, READINGS)
    positions = [tuple(r) for r in parked_positions(readings, fences).collect()]
    outside = [(r[1], float(r[5]), float(r[4])) for r in data[:90] if km(float(r[5]), float(r[4]), 33.0, -97.0) > 3]
    assert sorted(positions) == sorted(outside)
    assert [tuple(r) for r in suggested_pois(readings, fences, count=6).collect()] == by_hand(positions, 6)
    assert suggested_pois(readings.limit(0), fences).collect() == []


def test_parked_positions_end_the_periods_of_activity(spark):
    folder = tables_dir("odd")
    readings, pois = read_readings(spark, folder), read_pois(spark, folder)
    ends = parked_positions(readings, pois.limit(0))
    runs = jobs.vehicle_activity_runs(spark, folder)
    lasts = readings.withColumn("run_end", F.timestamp_millis(F.col("ts_ms") - F.col("ts_ms") % 5000)).join(runs, ["vehicle_id", "run_end"])
    lasts = lasts.groupBy("vehicle_id", "run_end").agg(F.max_by(F.struct("latitude", "longitude"), F.struct("ts_ms", "seq")).alias("p")).select("p.*")
    assert ends.count() == parse_coordinates(lasts).filter("abs(lat) <= 90 and abs(lng) <= 180").count()


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "sf0.01"])
def test_forecast_is_no_worse_than_the_mean(spark, tables):
    folder = tables_dir(tables)
    rows = jobs.traffic_forecast(spark, folder).collect()
    first = [(r.route_id, r.vehicle_type, r.batch_ts) for r in jobs.first_sightings(spark, folder).collect()]
    days = sorted({r.day for r in read_readings(spark, folder).select(F.to_date(F.timestamp_millis("ts_ms")).alias("day")).distinct().collect()})
    counts, per_day = {}, {}
    for route, vtype, at in first:
        hour = at.replace(minute=0, second=0, microsecond=0)
        counts[route, vtype, hour] = counts.get((route, vtype, hour), 0) + 1
        per_day.setdefault((route, vtype), []).append(at.date())
    wanted = {}
    for n, day in enumerate([*days, days[-1] + dt.timedelta(days=1)]):
        for key, seen in per_day.items():
            before = sum(d < day for d in seen)
            for hour in range(24 if before else 0):
                at = dt.datetime.combine(day, dt.time(hour))
                wanted[(*key, at)] = (counts.get((*key, at), 0) if day <= days[-1] else None, before / (24 * n))
    got = {(r.routeid, r.vehicletype, r.hour): (r.actual, r.forecast) for r in rows}
    assert len(got) == len(rows) and {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in wanted.items()}
    assert all(f >= 0 and math.isfinite(f) for _, f in got.values())
    known = [k for k, v in wanted.items() if v[0] is not None]
    error = sum((got[k][0] - got[k][1]) ** 2 for k in known)
    assert error <= 1.02 * sum((wanted[k][0] - wanted[k][1]) ** 2 for k in known)


def test_later_days_do_not_change_a_forecast(spark):
    readings = read_readings(spark, tables_dir("sf0.001"))
    cut = 1772755200000  # 2026-03-06
    early = traffic_forecast(readings.filter(F.col("ts_ms") < cut)).select("routeid", "vehicletype", "hour", "forecast")
    whole = traffic_forecast(readings).filter(F.unix_millis("hour") < cut + 86_400_000).select("routeid", "vehicletype", "hour", "forecast")
    assert early.count() and early.exceptAll(whole).count() == 0
    assert traffic_forecast(readings.limit(0)).collect() == []


def test_previous_values_skip_nulls_and_cross_slots(spark):
    rows = [("a", 0, 1), ("a", 10, None), ("a", 20, 2), ("a", 500, None), ("a", 9000, 3), ("a", 9001, 4), (None, 5, 7), (None, 9000, 8), ("b", 1, None)]
    frame = spark.createDataFrame([(k, t * 1000, v) for k, t, v in rows], "k string, ms long, v int")
    got = with_previous(frame, ["k"], ["ms"], ["v"], ms="ms").collect()
    assert {(r.k, r.ms // 1000): r.previous_v for r in got} == {
        ("a", 0): None, ("a", 10): 1, ("a", 20): 1, ("a", 500): 2, ("a", 9000): 2, ("a", 9001): 3, (None, 5): None, (None, 9000): 7, ("b", 1): None,
    }
