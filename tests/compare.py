"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "listing_sales", "listings", "listing_prices", "products", "seller_listings", "code_lists",
    "brand_assignments", "demand_forecasts", "monthly_plan", "inventory_snapshots", "channel_orders", "order_items",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def diff(spark_rows, duck_rows, places: int = 6, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal).

    Rows are sorted on values rounded to four places, then compared with a
    small relative tolerance on numbers.
    """
    a, b = normalized(spark_rows, 4), normalized(duck_rows, 4)
    fa, fb = normalized(spark_rows, 12), normalized(duck_rows, 12)
    order_a = sorted(range(len(fa)), key=lambda i: _key(tuple(_norm(v, 4) for v in fa[i])))
    order_b = sorted(range(len(fb)), key=lambda i: _key(tuple(_norm(v, 4) for v in fb[i])))
    if len(fa) == len(fb) and all(
        len(fa[i]) == len(fb[j]) and all(_close(x, y) for x, y in zip(fa[i], fb[j])) for i, j in zip(order_a, order_b)
    ):
        return []
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return [f"rows {len(a)} vs {len(b)}", f"only spark: {only_a}", f"only duckdb: {only_b}"]
