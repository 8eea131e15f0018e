"""Result comparison helpers: Spark rows against DuckDB rows or Python values."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["locations", "responses", "messages", "observations", "forecast_blocks", "service_answers"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each table registered as a view by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    """A hashable, tolerance-friendly form of one value."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def as_bag(rows, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return x == y or abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same_bag(actual, expected, digits: int = 9) -> None:
    """Equal as multisets; floats agree to about ``digits`` significant places."""
    a, e = as_bag(actual, digits), as_bag(expected, digits)
    missing = e - a
    extra = a - e
    # Values that straddle a rounding boundary: pair the leftovers by tolerance.
    tol = 10.0 ** (-digits + 1)
    left = list(extra.elements())
    unmatched = []
    for row in missing.elements():
        hit = next((i for i, other in enumerate(left) if _close(row, other, tol)), None)
        if hit is None:
            unmatched.append(row)
        else:
            left.pop(hit)
    missing, extra = Counter(unmatched), Counter(left)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False, digits: int = 9) -> None:
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    _, actual = spark_rows(df)
    if ordered:
        assert [tuple(norm(v, digits) for v in r) for r in actual] == \
               [tuple(norm(v, digits) for v in r) for r in expected]
    else:
        assert_same_bag(actual, expected, digits)
