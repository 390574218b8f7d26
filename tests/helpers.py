"""Comparison helpers for the tests: run reference SQL on DuckDB over the same
Parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = [
    "customers",
    "products",
    "product_variants",
    "shop_orders",
    "order_items",
    "customer_updates",
    "product_updates",
    "variant_updates",
    "reload_orders",
    "reload_items",
    "variant_costs",
]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> None:
    """The DataFrame holds exactly the rows of the SQL (as a multiset, or in
    order when ``ordered``), with the same column names."""
    got_rows = [tuple(r) for r in df.collect()]
    cols, exp_rows = duckdb_rows(sql, folder)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        got, exp = [tuple(_norm(v) for v in r) for r in got_rows], [tuple(_norm(v) for v in r) for r in exp_rows]
    else:
        got, exp = normalize(got_rows), normalize(exp_rows)
    if got != exp:
        missing = [r for r in exp if r not in got][:5]
        extra = [r for r in got if r not in exp][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; missing {missing}; unexpected {extra}"
        )
