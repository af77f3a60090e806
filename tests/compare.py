"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

LANDING = ("shop_orders", "buyers", "merchants", "products", "category_names", "order_lines",
           "order_payments", "order_reviews", "geo_points", "seller_terms", "seller_payouts")


def duckdb_rows(source_dir: str, sql: str, tables=None) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    for name, df in (tables or {}).items():
        con.register(name, df.toArrow())
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, source_dir: str, sql: str, tables=None):
    """Compare with a statement; ``tables`` are further DataFrames that it reads, by name."""
    cols, expected = duckdb_rows(source_dir, sql, tables)
    got = normalized([tuple(r) for r in spark_df.collect()])
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
