"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def _canon(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_canon(x) for x in v))
    if hasattr(v, "tolist"):
        return _canon(v.tolist())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_canon(v) for v in r) for r in rows)


def duckdb_rows(root: str, sql: str, tables=("place_snapshots", "api_pages", "column_specs")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).fetchall(), [d[0] for d in con.sql(sql).description]


def assert_same(spark_df, root: str, sql: str):
    expected, cols = duckdb_rows(root, sql)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else None
    assert got is not None, f"columns differ: {spark_df.columns} vs {cols}"
    g, e = rows_multiset(got), rows_multiset(expected)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}, extra e.g. {list(extra)[:2]}")
