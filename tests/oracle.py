"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("movies", "ratings", "raters", "live_ratings")


def duck(data_dir: str | None = None, frames: dict | None = None):
    con = duckdb.connect()
    if data_dir:
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, pdf in (frames or {}).items():
        con.register(name, pdf)
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(sql: str, data_dir: str | None = None, frames: dict | None = None):
    return normalise(duck(data_dir, frames).execute(sql).fetchall())


def assert_matches(df, sql, data_dir=None, frames=None, columns=None):
    if columns is not None:
        assert df.columns == columns, df.columns
    got = spark_rows(df)
    want = duck_rows(sql, data_dir, frames)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
