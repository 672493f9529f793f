"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "depots", "catalog_products", "shop_users", "shop_orders", "order_lines", "stock_units", "web_events",
    "raw_clickstream", "landing_csv",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool) and v > 10**17:
        # pandas nanosecond timestamps as ints
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 4):.4f}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs at {i}: {ra} vs {re_}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                        f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
                    )
            else:
                assert x == y, f"row {i} col {j}: {x!r} vs {y!r}\n{ra}\n{re_}"
