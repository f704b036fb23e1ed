"""Comparison helpers for tests."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 4)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(x) for x in r) for r in df.collect()), key=_sort_key)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(base_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base_dir, f)}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = sorted((tuple(normalize(x) for x in r) for r in res.fetchall()), key=_sort_key)
    return cols, rows


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal rows; numbers may differ by what summing in another order changes."""
    assert len(got) == len(want)
    for a, b in zip(got, want, strict=True):
        close = [math.isclose(x, y, rel_tol=1e-9, abs_tol=1.1e-6) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)]
        assert all(close), (a, b)
