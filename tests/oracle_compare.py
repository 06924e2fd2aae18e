"""Compare a Spark DataFrame with the rows of a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

DATASETS = (
    "product_export", "sales_lines", "order_list", "purchase_lines", "api_sales_orders",
    "api_purchase_orders", "api_products", "api_stock", "api_boms", "supplier_feed_rows",
    "web_pages", "ref_lookups", "second_rival_pages", "second_rival_watch",
)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DATASETS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = [c for c in rel.columns]
    rows = rel.fetchall()
    index = [got.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in rows]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, bool | int):
            out.append((1, float(v)))
        elif isinstance(v, dt.datetime | dt.date):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_rows: list[tuple], sql_rows: list[tuple]) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    b = sorted(([_norm(v) for v in r] for r in sql_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)}, sql {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != sql {rb}")
            if len(problems) > 5:
                break
    return problems
