"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "log_records log_arrivals offset_ledger blocklist text_lines people scores raw_lines courses "
    "teacher_basic teacher_info"
).split()


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df: DataFrame, base_dir: str, sql: str) -> int:
    """The multiset of rows of ``df`` equals that of ``sql``; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if left != right:
        only_s = list((left - right).items())[:5]
        only_d = list((right - left).items())[:5]
        raise AssertionError(f"rows differ: spark-only {only_s}; duckdb-only {only_d}")
    return len(s_rows)
