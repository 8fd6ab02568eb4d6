"""Comparison of Spark results with reference statements run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("price_lines", "asset_files", "screen_runs")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _sort(rows):
    def k(row):
        return tuple((x is None, str(type(x).__name__) if not isinstance(x, (int, float)) else "num",
                      0 if x is None else (x if isinstance(x, (int, float)) else str(x))) for x in row)
    return sorted(rows, key=k)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same(got, want, rel: float = 1e-9, key_columns: int | None = None) -> None:
    """Same columns and, after sorting, the same rows (floats within ``rel``)."""
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, (gcols, wcols)
    a = _sort([tuple(_norm(v) for v in r) for r in grows])
    b = _sort([tuple(_norm(v) for v in r) for r in wrows])
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert all(close(x, y, rel) for x, y in zip(ra, rb)), f"{ra} != {rb}"
