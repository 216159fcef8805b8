"""Helpers shared by the tests: data folders, DuckDB queries and bag comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime

import duckdb

LANDED = (
    "watchlists",
    "coin_meta",
    "coin_docs",
    "price_rows",
    "trend_rows",
    "chart_responses",
    "interest_responses",
    "model_hours",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_query(sql: str, folder: str) -> list[tuple]:
    """Run SQL in DuckDB with each landed table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDED:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_bag(spark_rows, duck_rows):
    left, right = norm_rows(spark_rows), norm_rows(duck_rows)
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"spark-only {sum(only_left.values())}: {list(only_left.items())[:5]} ... "
        f"duckdb-only {sum(only_right.values())}: {list(only_right.items())[:5]}"
    )
