"""Comparing a Spark answer with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trajectories", "position_messages", "archived_positions", "range_requests", "events",
]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return ("0null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("1nan",)
        return ("2num", value)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return ("0null",)
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ("3ts", ts.to_pydatetime())
    if value is pd.NaT:
        return ("0null",)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("4bin", bytes(value))
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, int):
        return ("2num", float(value))
    return ("5txt", str(value))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (bytes, bytearray, memoryview, str)) and pd.isna(v) is True) else v) for v in rec))
    return out


def _close(a, b, rel=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        key = lambda r: tuple((x[0], repr(x[1:])) if x[0] != "2num" else (x[0], "%.6e" % x[1]) for x in r)
        a, b = sorted(a, key=key), sorted(b, key=key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
