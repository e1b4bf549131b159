"""Compare a Spark job's result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row) + tuple(
        (x is None, x if isinstance(x, float) else 0.0) for x in row
    )


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, root: str, sql: str, digits: int = 6, tol: float = 0.0101) -> int:
    """Assert the DataFrame holds the same multiset of rows as the SQL; returns the row count.

    Floats may differ by ``tol`` (one unit in the second decimal), since a value
    half-way between two rounded results rounds by its decimal text in Spark and by
    its binary value in DuckDB.
    """
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w, tol)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nfirst differences: {bad[:5]}")
    return len(got)
