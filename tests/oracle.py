"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
import re

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(set(re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)", sql, flags=re.I))):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def _close(a, b, tol) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """Same multiset of rows; doubles agree to ``10 ** -digits``."""
    rows = [tuple(r) for r in spark_df.collect()]
    expected = duckdb_rows(data_dir, sql)
    assert len(rows) == len(expected), (len(rows), len(expected))
    raw_got = sorted(rows, key=lambda r: repr(normalise([r], 3)[0]))
    raw_want = sorted(expected, key=lambda r: repr(normalise([r], 3)[0]))
    tol = 10.0 ** -digits
    bad = [(g, w) for g, w in zip(raw_got, raw_want) if not _close(tuple(g), tuple(w), tol)]
    assert not bad, bad[:5]
