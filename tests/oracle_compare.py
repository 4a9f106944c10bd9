"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os


def duckdb_rows(base_dir: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables of ``base_dir`` as views."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{base_dir}/{name}')"
            )
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (6, v)
    return (7, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, base_dir: str, sql: str) -> None:
    """The Spark result equals the reference SQL's as a multiset (floats to 1e-9)."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    def key(row):
        return tuple(_norm(v) for v in row)

    for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
        assert all(_close(x, y) for x, y in zip(a, e)), (a, e)
