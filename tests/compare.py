"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

import os

import duckdb
import pandas as pd

TABLES = ("sensor_readings", "sensor_messages", "points_of_interest", "poi_writes", "total_writes")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_integer_dtype(s) and s.isna().any():
            s = s.astype("float64")
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object")
        elif pd.api.types.is_float_dtype(s):
            s = s.round(digits).astype("object").where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            s = s.astype("object")
        else:
            s = s.map(lambda v: bytes(v) if isinstance(v, (bytearray, memoryview)) else v)
            s = s.astype("object").where(s.notna(), None)
        out[c] = s
    return out


def rows(df: pd.DataFrame) -> list[tuple]:
    n = normalize(df)
    return sorted((tuple(r) for r in n.itertuples(index=False)), key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows(got), rows(expected)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {only_got}; only expected: {only_exp}"
        )
