"""A small hand-worked drive that covers the boundaries of the sightings and count rules.

``t`` is seconds after 2024-01-01 00:00:00 UTC. All rows are made up for the tests.
"""

from roadwatch.schema import READINGS

T0_MS = 1704067200000

# seq, t, vehicle, type, route, latitude, longitude
DRIVE = [
    (1, 0, "A", "Bus", "Route-1", "34.06454", "-96.594215"),
    (2, 2, "A", "Bus", "Route-2", "34.3343", "-96.594215"),
    (3, 3, "B", "Bus", "Route-1", "34.3344", "-96.594215"),
    (4, 59, "C", "Truck", "Route-1", "34.06454", "-96.3"),
    (5, 60, "D", "Bus", "Route-1", "34.3", "-96.3"),
    (6, 3000, "A", "Bus", "Route-1", "35.0", "-96.0"),
    (7, 3600, "B", "Bus", "Route-1", "35.0", "-96.0"),
    (8, 3660, "C", "Truck", "Route-1", "35.0", "-96.0"),
    (9, 3660, "E", "Bus", "Route-1", "35.0", "-96.0"),
    (10, 6000, "A", "Bus", "Route-1", "35.0", "-96.0"),
    (11, 9605, "A", "Bus", "Route-1", "35.0", "-96.0"),
]


def drive_rows(rows=DRIVE):
    return [
        (seq, vid, vtype, route, lng, lat, T0_MS + 1000 * t, 50.0, 20.0)
        for seq, t, vid, vtype, route, lat, lng in rows
    ]


def drive_df(spark, rows=DRIVE):
    return spark.createDataFrame(drive_rows(rows), READINGS)


def seconds(ts) -> int:
    """Seconds after the drive's start for a timestamp collected from Spark (naive UTC)."""
    import datetime as dt

    start = dt.datetime(2024, 1, 1)
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return int((ts - start).total_seconds())
