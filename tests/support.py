"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

FEED_TABLES = [
    "store_days",
    "store_day_corrections",
    "store_master",
    "feed_batches",
    "region_holidays",
]


def data_dir(scale: str) -> str:
    """Folder of the feed tables at ``scale`` (e.g. 'sf0.01') under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each feed table registered as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 1):020.1f}"))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare_rows(got, expected, rel: float = 1e-9, abs_: float = 1e-6, ordered: bool = False):
    """Return a list of mismatch descriptions (empty when the row multisets agree)."""
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(g) != len(e):
        return [f"row count {len(g)} != {len(e)}"]
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    problems = []
    for i, (a, b) in enumerate(zip(g, e)):
        if len(a) != len(b) or not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) >= 5:
                break
    return problems
