"""Keyed tables: the current row per key, expiring rows, and rows alive at given instants.

The output stores are upserted by key and their POI rows expire, so the
visible contents of a store are a function of its write history. These
operators compute that function with aggregations that combine map-side, so
a key written a third of all times never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import POI_TTL_S


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (last write wins).

    Null parts of a key are values of their own. ``columns`` are the output
    columns (default: all columns of ``df``).
    """
    cols = list(columns) if columns is not None else list(df.columns)
    last = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(last.alias("_last")).select("_last.*")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows with equal keys are identical copies.

    Columns keep their order. The aggregation combines map-side, so a group of
    copies of any size is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    one = F.any_value(F.struct(*others)).alias("_one")
    out = df.groupBy(*keys).agg(one).select(*keys, "_one.*")
    return out.select(*df.columns)


def with_expiry(df: DataFrame, ts: str = "timestamp", ttl_s: int = POI_TTL_S) -> DataFrame:
    """Add ``expires_at = ts + ttl``: the row is visible while ``ts <= T < expires_at``."""
    return df.withColumn(
        "expires_at", F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(int(ttl_s) * 1_000_000))
    )


def live_instants(
    df: DataFrame,
    ts: str,
    ttl_s: int = POI_TTL_S,
    every_s: int = 3600,
    out: str = "as_of",
) -> DataFrame:
    """Pair each row with every grid instant at which it is alive.

    A row written at ``ts`` is alive at ``T`` when ``ts <= T < ts + ttl``. The
    instants are the multiples of ``every_s`` seconds since the epoch (whole
    UTC hours by default). Each row meets at most ``ceil(ttl / every)`` of
    them, so this is a bounded expansion rather than a range join.
    """
    step = int(every_s) * 1_000_000
    t = F.unix_micros(F.col(ts))
    first = t + F.pmod(F.lit(step) - F.pmod(t, F.lit(step)), F.lit(step))
    last_alive = t + F.lit(int(ttl_s) * 1_000_000 - 1)
    last = last_alive - F.pmod(last_alive, F.lit(step))
    grid = F.when(
        first <= last, F.sequence(first, last, F.lit(step).cast("long"))
    ).otherwise(F.array().cast("array<long>"))
    x = df.withColumn("_as_of_us", F.explode(grid))
    return x.withColumn(out, F.timestamp_micros(F.col("_as_of_us"))).drop("_as_of_us")


def live_rows(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    order: Sequence[str],
    ttl_s: int = POI_TTL_S,
    every_s: int = 3600,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Visible contents of an expiring keyed store at each grid instant.

    For each instant and key with a live row, the live row with the greatest
    ``order``. Instants with nothing alive give no rows. Output columns are
    ``as_of`` then ``columns`` (default: all columns of ``df``).
    """
    cols = list(columns) if columns is not None else list(df.columns)
    alive = live_instants(df, ts, ttl_s, every_s)
    return latest_by_key(alive, ["as_of", *keys], order, columns=["as_of", *cols])


# Largest instants table that is broadcast; beyond it the join shuffles.
MAX_BROADCAST_INSTANTS = 1_000_000


def live_rows_at(
    df: DataFrame,
    instants: DataFrame,
    ts: str,
    keys: Sequence[str],
    order: Sequence[str],
    ttl_s: int = POI_TTL_S,
    columns: Sequence[str] | None = None,
    broadcast_limit: int = MAX_BROADCAST_INSTANTS,
) -> DataFrame:
    """Visible contents of an expiring keyed store at each instant of a table (column ``as_of``).

    A range join done as an equi-join: time is cut into buckets one row
    lifetime long, a row alive on ``[ts, ts + ttl)`` meets the instants of its
    own bucket and the next one, and the exact interval test follows. The
    instants side is broadcast when its row count is checked to be small.
    """
    cols = list(columns) if columns is not None else list(df.columns)
    width = int(ttl_s) * 1_000_000
    t = F.unix_micros(F.col(ts))
    first = F.floor(t / F.lit(width)).cast("long")
    rows = df.withColumn("_tb", F.explode(F.array(first, first + 1)))
    points = instants.select("as_of").distinct()
    points = points.withColumn("_tb", F.floor(F.unix_micros("as_of") / F.lit(width)).cast("long"))
    if points.count() <= broadcast_limit:
        points = F.broadcast(points)
    joined = rows.join(points, "_tb").filter(
        (F.col(ts) <= F.col("as_of"))
        & (F.col("as_of") < F.timestamp_micros(t + F.lit(width)))
    )
    return latest_by_key(joined, ["as_of", *keys], order, columns=["as_of", *cols])
