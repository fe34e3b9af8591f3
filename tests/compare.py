"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["buildings", "popups", "users", "building_likes", "like_toggles", "inquiries", "carousels", "magazines",
          "magazine_details", "requests", "parcel_register", "area_feed", "uploaded_images"]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return Counter(normalize(tuple(r)) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(normalize(tuple(r)) for r in df.collect())


def diff(expected: Counter, got: Counter, limit: int = 5) -> str:
    missing = list((expected - got).items())[:limit]
    extra = list((got - expected).items())[:limit]
    return f"missing={missing} extra={extra}"
