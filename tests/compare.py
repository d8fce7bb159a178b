"""Row-set comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("pageviews", "user_changes", "topic_dump", "schema_registry")


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base_dir}/{t}.parquet"
        if not os.path.exists(path):
            continue
        path += "/*.parquet" if os.path.isdir(path) else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value.asDict(recursive=False).values())
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def spark_rows(df):
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def _key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = sorted(spark_rows(df), key=_key)
    want = sorted((tuple(normalise(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row {g} != expected {w}"
