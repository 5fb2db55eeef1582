"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("laps", "weather", "race_sessions", "fuel_rates", "lap_predictions", "prediction_draws")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((2, str(v)))
    return out


def rows_equal(got: list[tuple], want: list[tuple], rel: float = 1e-7, abs_tol: float = 1e-6) -> str | None:
    """None when equal as bags (floats with tolerance), else a message."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted([tuple(_norm(v) for v in r) for r in got], key=_sort_key)
    w = sorted([tuple(_norm(v) for v in r) for r in want], key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
            elif x != y:
                return f"row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
    return None


def compare(df, sql: str, data_dir: str, **tol) -> str | None:
    cols = df.columns
    con = duck(data_dir)
    rel = con.sql(sql)
    if sorted(rel.columns) != sorted(cols):
        return f"columns differ: spark {cols} vs sql {rel.columns}"
    want = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    got = [tuple(r) for r in df.collect()]
    return rows_equal(got, want, **tol)
