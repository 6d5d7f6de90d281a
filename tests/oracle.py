"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "persons", "addresses", "companies", "staff", "customer_accounts", "products",
    "order_headers", "order_lines", "order_requests", "customer_dim", "customer_stage",
    "territory_requests",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("n", str(Decimal(repr(round(value, 6))).normalize()) if value != 0 else "0")
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", str(Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", value)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> int:
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    if ordered:
        assert got == want, f"order or rows differ: first got {got[:5]}, want {want[:5]}"
    else:
        g, w = Counter(got), Counter(want)
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        assert g == w, f"{len(got)} rows vs {len(want)} expected; missing {missing}; extra {extra}"
    return len(got)


def assert_same_frames(got_df, want_df) -> None:
    """Two DataFrames hold the same multiset of rows (nulls allowed)."""
    got, want = Counter(rows_of_spark(got_df)), Counter(rows_of_spark(want_df))
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert got == want, f"missing {missing}; extra {extra}"
