"""Coordinate parsing and great-circle distance as Spark column expressions.

Everything here stays inside whole-stage code generation; there is no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import EARTH_RADIUS_KM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a trimmed decimal number can hold, plus the white space that is trimmed.
_NUMBER_CHARS = "0123456789+-.eE"
_SPACE_CHARS = " \t\n\x0b\f\r"


def parse_coordinate(text: Column | str, strict: bool = False) -> Column:
    """Read coordinate text as a double.

    The text is trimmed of white space and must be a decimal number (sign and
    exponent allowed). Other text, NaN, infinities and null give null. There is
    no range check. With ``strict=True`` bad non-null text raises instead.

    The check is a character-set test plus ``try_cast``: the cast already
    accepts exactly the decimal grammar once hex digits, type suffixes and the
    words NaN and Infinity are ruled out by the character set, and it needs no
    regular expression, which matters because Catalyst copies this expression
    into every predicate that uses the coordinate.
    """
    t = _col(text)
    value = t.try_cast("double")
    only_number_chars = F.translate(t, _NUMBER_CHARS + _SPACE_CHARS, "") == F.lit("")
    ok = only_number_chars & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    parsed = F.when(ok, value)
    if strict:
        return F.when(t.isNull() | ok, parsed).otherwise(
            F.raise_error(F.concat(F.lit("bad coordinate text: "), t))
        )
    return parsed


def parse_coordinates(
    df: DataFrame,
    lat_text: str = "latitude",
    lng_text: str = "longitude",
    strict: bool = False,
) -> DataFrame:
    """Add ``lat`` and ``lng`` parsed from the text coordinates of each reading.

    The pair is produced by a one-element ``inline``, so each coordinate is
    parsed once per row: filters on ``lat`` and ``lng`` (range tests, distance)
    reference the generated columns instead of Catalyst copying the parse
    into every predicate that is pushed down.
    """
    pair = F.struct(
        parse_coordinate(lat_text, strict).alias("lat"),
        parse_coordinate(lng_text, strict).alias("lng"),
    )
    return df.select("*", F.inline(F.array(pair)))


def haversine_km(
    lat1: Column | str,
    lng1: Column | str,
    lat2: Column | str,
    lng2: Column | str,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlng/2)``, differences taken
    in degrees and then converted, and ``d = R * 2 * atan2(sqrt(a), sqrt(1 - a))``.
    Rounding can push ``a`` just above 1 near antipodes, so it is capped at 1;
    a null input gives a null distance.
    """
    la1, lo1, la2, lo2 = map(_col, (lat1, lng1, lat2, lng2))
    half_dlat = F.radians(la2 - la1) / 2
    half_dlng = F.radians(lo2 - lo1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(la1)) * F.cos(F.radians(la2)) * F.pow(
        F.sin(half_dlng), 2
    )
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(radius_km) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def latitude_band_deg(radius_km: Column | float) -> Column:
    """Half-height in degrees of the latitude band that holds a circle of this radius."""
    r = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    return F.degrees(r / F.lit(EARTH_RADIUS_KM))


def may_be_within(lat: Column, center_lat: Column, radius_km: Column) -> Column:
    """Cheap necessary condition for ``haversine_km <= radius_km``.

    For latitudes in [-90, 90] the distance is at least ``R * |dlat|``, so a
    point outside the latitude band cannot be in range. Latitudes outside that
    range are not range-checked by the parser, so they always go on to the
    exact test.
    """
    band = latitude_band_deg(radius_km) + F.lit(1e-9)
    return (F.abs(lat) > 90) | (F.abs(lat - center_lat) <= band)


def with_distance(
    df: DataFrame,
    lat: float | str,
    lng: float | str,
    out: str = "distance_km",
    from_lat: str = "lat",
    from_lng: str = "lng",
) -> DataFrame:
    """Add the distance in km from each row's (lat, lng) to a point or to point columns."""
    la = F.lit(float(lat)) if isinstance(lat, (int, float)) else F.col(lat)
    lo = F.lit(float(lng)) if isinstance(lng, (int, float)) else F.col(lng)
    return df.withColumn(out, haversine_km(from_lat, from_lng, la, lo))

