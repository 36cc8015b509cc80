"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same_rows(df, root: str, sql: str, digits: int = 6, float_tol: float = 1e-6) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows.

    Columns are matched by name. Floats are compared with a tolerance: rows
    are first matched exactly on rounded values, then the leftovers pairwise
    after sorting.
    """
    cols, rows = duckdb_rows(root, sql)
    spark_cols = df.columns
    assert sorted(cols) == sorted(spark_cols), (cols, spark_cols)
    got = [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in rows]
    cg, cw = Counter(got), Counter(want)
    only_got = sorted((cg - cw).elements(), key=repr)
    only_want = sorted((cw - cg).elements(), key=repr)
    assert len(only_got) == len(only_want), (len(got), len(want), only_got[:5], only_want[:5])
    for a, b in zip(only_got, only_want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
    return len(got)
