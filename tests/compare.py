"""Helpers to compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("sheet_rows", "release_files", "index_pages", "school_links", "school_register",
          "published_labels")


def data_root(size: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads = 1")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(result) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in result)


def diff(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty string when the multisets of rows agree, else a short description."""
    left = rows_of(r for r in spark_df.collect())
    right = rows_of(con.execute(sql).fetchall())
    if left == right:
        return ""
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return (f"spark {sum(left.values())} rows, sql {sum(right.values())} rows; "
            f"only in spark: {only_l}; only in sql: {only_r}")
