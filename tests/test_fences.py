"""The grid-cell fence join returns exactly the pairs a test of every pair returns."""

import math
import random

import pytest
from compare import rows
from pyspark.sql import functions as F

from roadwatch.functions.geo import parse_coordinates
from roadwatch.operators.geofence import _dealt, match_pois, on_globe
from roadwatch.schema import POIS, READINGS

# Made-up fences: ordinary ones, at and near both poles, across the antimeridian,
# radius 0, a negative radius, a circle larger than a hemisphere, and type filters.
FENCES = [
    ("F-city", 34.06, -96.59, 30.0, None, None),
    ("F-zero", 34.5, -96.2, 0.0, None, None),
    ("F-north", 89.95, 10.0, 50.0, None, None),
    ("F-pole", 90.0, 0.0, 20.0, None, None),
    ("F-south", -89.9, -170.0, 40.0, None, None),
    ("F-date", 0.0, 179.95, 25.0, None, None),
    ("F-west", 10.0, -179.99, 15.0, None, None),
    ("F-huge", 20.0, 40.0, 12000.0, None, None),
    ("F-neg", 34.0, -96.0, -5.0, None, None),
    ("F-route", 34.06, -96.59, 30.0, "Route-1", None),
    ("F-type", 34.06, -96.59, 30.0, None, "us"),
    ("F-empty", 34.06, -96.59, 30.0, None, ""),
]


def _readings(spark, n=1500, seed=7):
    rnd = random.Random(seed)
    centres = [(f[1], f[2], f[3]) for f in FENCES]
    data = []
    for seq in range(n):
        if rnd.random() < 0.7:
            lat, lng, r = rnd.choice(centres)
            spread = max(abs(r), 1.0) / 80.0
            lat, lng = lat + rnd.uniform(-spread, spread), lng + rnd.uniform(-2 * spread, 2 * spread)
        else:
            lat, lng = rnd.uniform(-95, 95), rnd.uniform(-200, 200)
        if rnd.random() < 0.03:
            lat, lng = lng, lat
        vtype = rnd.choice(["Bus", "bus", "Minibus", "Truck", None])
        route = rnd.choice(["Route-1", "Route-2", None])
        data.append((seq, f"V{seq % 50}", vtype, route, repr(lng), repr(lat), 1704067200000 + seq, 1.0, 1.0))
    data.append((n, "V-exact", "Bus", "Route-1", "-96.2", "34.5", 1704067200000, 1.0, 1.0))
    return spark.createDataFrame(data, READINGS)


def _distance_km(lat1, lng1, lat2, lng2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(
        math.radians(lat2)
    ) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    a = min(a, 1.0)
    return 6371.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _every_pair(parsed_rows):
    """Pairs within range by testing every reading against every fence, in plain Python."""
    sure, unsure = set(), set()
    for r in parsed_rows:
        for poi_id, plat, plng, radius, proute, ptype in FENCES:
            if proute is not None and r.route_id != proute:
                continue
            if ptype is not None and (r.vehicle_type is None or ptype not in r.vehicle_type):
                continue
            d = _distance_km(r.lat, r.lng, plat, plng)
            if abs(d - radius) <= 1e-6:
                unsure.add((poi_id, r.seq))
            elif d <= radius:
                sure.add((poi_id, r.seq))
    return sure, unsure


def test_grid_join_equals_every_pair(spark):
    readings = _readings(spark)
    pois = spark.createDataFrame(FENCES, POIS)
    got_rows = match_pois(readings, pois, keep=("seq",)).select("poi_id", "seq").collect()
    got = {(r.poi_id, r.seq) for r in got_rows}
    assert len(got) == len(got_rows)
    parsed = parse_coordinates(readings).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    sure, unsure = _every_pair(parsed.select("seq", "route_id", "vehicle_type", "lat", "lng").collect())
    assert sure <= got <= sure | unsure
    hits = {}
    for poi_id, _ in got:
        hits[poi_id] = hits.get(poi_id, 0) + 1
    assert hits["F-zero"] == 1
    assert "F-neg" not in hits
    for edge in ("F-north", "F-pole", "F-south", "F-date", "F-west", "F-huge"):
        assert hits.get(edge, 0) > 0, edge


@pytest.mark.parametrize("share", [0.001, 0.02, 1.0])
def test_broadcast_limit_falls_back_to_a_shuffle_join(spark, share):
    readings = _readings(spark, n=300, seed=3)
    pois = spark.createDataFrame(FENCES, POIS)
    small = match_pois(readings, pois, keep=("seq",))
    shuffled = match_pois(readings, pois, keep=("seq",), broadcast_limit=0, crowded_share=share)
    assert rows(small.toPandas()) == rows(shuffled.toPandas())


def test_crowded_cells_are_dealt_into_parts(spark):
    readings = spark.range(1000).select(
        F.when(F.col("id") < 900, 7).otherwise(F.col("id")).alias("_cell_lat"), F.lit(1).alias("_cell_lng"), F.lit("V").alias("vehicle_id"), F.col("id").alias("ts_ms")
    )
    cells = spark.createDataFrame([(7, 1, "F"), (950, 1, "G")], "_cell_lat long, _cell_lng int, poi_id string")
    dealt, fences = _dealt(readings, cells, 0.05)
    assert dealt.groupBy("_cell_lat", "_part").count().agg(F.max("count")).first()[0] < 100
    assert dealt.join(fences, ["_cell_lat", "_cell_lng", "_part"]).count() == 901


def test_points_beyond_a_pole_lie_on_the_other_side(spark):
    points = [(95.0, 10.0), (-96.5, 34.0), (90.0, 5.0), (180.0, 0.0), (275.0, 0.0), (12.5, 190.0)]
    frame = spark.createDataFrame(points, "lat double, lng double")
    got = frame.select(*(c.alias(n) for c, n in zip(on_globe(F.col("lat"), F.col("lng")), "ab"))).collect()
    assert [tuple(r) for r in got] == [(85.0, 190.0), (-83.5, 214.0), (90.0, 5.0), (0.0, 180.0), (-85.0, 0.0), (12.5, 190.0)]
    assert all(abs(_distance_km(*p, 34.0, -96.0) - _distance_km(*q, 34.0, -96.0)) < 1e-6 for p, q in zip(points, got))
