"""Shared helpers: DuckDB views over the feeds and order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FEEDS = ("wine_feed", "winery_feed", "rating_feed", "picture_feed")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def feed_folder(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", "")
    return ("s", v)


def _key(row):
    return tuple(("0", "") if x[0] == "n" and isinstance(x[1], float) and math.isnan(x[1])
                 else (x[0], round(x[1], 6)) if x[0] == "n" else x for x in row)


def _close(a, b, tol):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, tol) for x, y in zip(a[1], b[1]))
    return a == b


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def spark_rows_utc(df):
    """Collect with timestamps rendered in UTC whatever the machine's zone."""
    from pyspark.sql import functions as F, types as T
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
                        .cast("timestamp_ntz").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return spark_rows(df.select(*cols))


def assert_same_rows(actual, expected, tol=1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y)), \
            f"rows differ: {x} vs {y}"
