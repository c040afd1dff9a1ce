"""Distance and coordinate parsing against worked values."""

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.geo import haversine_km, parse_coordinate

DISTANCES = [
    (34.06454, -96.594215, 34.06454, -96.594215, 0.0),
    (34.3343, -96.594215, 34.06454, -96.594215, 29.995943),
    (34.3344, -96.594215, 34.06454, -96.594215, 30.007063),
    (34.06454, -96.3, 34.06454, -96.594215, 27.101509),
    (34.3, -96.3, 34.06454, -96.594215, 37.655566),
    (0.0, 0.0, 0.0, 1.0, 111.194927),
    (0.0, 179.9, 0.0, -179.9, 22.238985),
    (89.9, 0.0, 89.9, 180.0, 22.238985),
    (8.0, 0.0, -8.0, 180.0, 20015.086796),
]


def parse_coordinate_by_pattern(text):
    """The same reading spelled with a pattern: optional sign, digits with an optional fraction or a bare one, optional exponent."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    value = trimmed.try_cast("double")
    number = trimmed.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(number & ~F.isnan(value) & (F.abs(value) != float("inf")), value)


def test_distances(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, km double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("d"), "km").collect()
    for r in got:
        assert round(r.d, 6) == pytest.approx(r.km, abs=1e-6)


def test_distance_is_symmetric_and_null_safe(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, km double")
    df = df.select(
        haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")
    )
    for r in df.collect():
        assert r.x == pytest.approx(r.y, abs=1e-9)
    nulls = spark.createDataFrame([(None, 1.0)], "a double, b double")
    assert nulls.select(haversine_km("a", "b", F.lit(0.0), F.lit(0.0))).first()[0] is None


TEXTS = [
    (" 34.5 ", 34.5), ("3.45e1", 34.5), ("34.5d", None), ("0x1p3", None), ("NaN", None),
    ("Infinity", None), ("-Infinity", None), ("nan", None), ("inf", None), ("", None),
    ("abc", None), ("34,5", None), ("N/A", None), ("-", None), ("null", None), ("0.0", 0.0),
    ("\t-96.5\n", -96.5), ("1e400", None), (".5", 0.5), ("5.", 5.0), ("3 4", None), (None, None),
]


def test_coordinate_text(spark):
    df = spark.createDataFrame(TEXTS, "t string, want double")
    for r in df.select(parse_coordinate("t").alias("v"), "want", "t").collect():
        assert r.v == r.want, r.t


def test_fast_parse_equals_the_pattern(spark):
    df = spark.createDataFrame(TEXTS, "t string, want double")
    out = df.select(parse_coordinate("t").alias("a"), parse_coordinate_by_pattern("t").alias("b"))
    assert out.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_strict_parse_raises_on_bad_text(spark):
    df = spark.createDataFrame([("abc",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_coordinate("t", strict=True)).collect()
