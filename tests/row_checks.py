"""Comparing the rows of a Spark result with those of reference SQL or of another frame."""

from __future__ import annotations

import math
import os

from probelake.sources.schemas import SOURCE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return str(value)
        return float(f"{value:.{digits}g}")
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if hasattr(value, "tzinfo") and hasattr(value, "timestamp") and hasattr(value, "hour"):
        return round(value.timestamp(), 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    return cols, rows


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(df, sql: str, data_dir: str, exclude=(), digits: int = 9):
    """The Spark result and the SQL result hold the same rows, in any order."""
    cols, rows = duckdb_rows(sql, data_dir)
    keep = [c for c in df.columns if c not in exclude]
    assert [c for c in cols if c not in exclude] == keep, (cols, keep)
    idx = [cols.index(c) for c in keep]
    expected = sorted((tuple(_norm(r[i], digits) for i in idx) for r in rows), key=_key)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.select(*keep).collect()), key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (keep, g, e)


def assert_same_frames(got, want, exclude=(), digits: int = 9):
    """Two DataFrames hold the same rows, in any order, floats compared to ``digits`` significant digits."""
    keep = [c for c in want.columns if c not in exclude]
    a = sorted((tuple(_norm(v, digits) for v in r) for r in got.select(*keep).collect()), key=_key)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in want.select(*keep).collect()), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (keep, x, y)
