"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ride_log", "ride_topic", "point_topic", "series_points", "text_lines", "panels")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return int(ts.value // 1000)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", "replace")
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in r) for r in records]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return False


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_: float = 1e-9, label: str = ""):
    a = sorted(rows_of(spark_rows), key=_sort_key)
    b = sorted(rows_of(duck_rows), key=_sort_key)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} reference rows"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. {bad[:3]}"


def spark_vs_sql(df, con, sql: str, **tol):
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_df = con.execute(sql).fetchall()
    assert_same_rows(spark_rows, duck_df, **tol, label=",".join(cols))
