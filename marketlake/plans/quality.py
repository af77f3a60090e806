"""Data-quality checks, the gate that records and enforces them, and key checks.

A check is a name, a one-row query producing a value, and a pass rule on
that value. All checks are evaluated in one Spark job (a union of one-row
aggregates); a NULL value fails its check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import orphans
from marketlake.plans.reconcile import payment_bridge
from marketlake.plans.star import STAR_KEYS
from marketlake.sources.warehouse import Warehouse

HISTORY_LAYER = "audit"
HISTORY_TABLE = "check_history"
HISTORY_SCHEMA = "run_ts timestamp, check_name string, value double, passed boolean"


@dataclass(frozen=True)
class Check:
    """A named one-value query and the rule its value must meet."""

    name: str
    value: DataFrame  # one row, one column
    rule: Callable[[Column], Column]


def check_results(checks: Sequence[Check]) -> DataFrame:
    """(check_name, value, passed) for every check; NULL values fail."""
    parts = []
    for chk in checks:
        v = chk.value.select(F.col(chk.value.columns[0]).cast("double").alias("value"))
        parts.append(v.select(F.lit(chk.name).alias("check_name"), "value",
                              F.coalesce(chk.rule(F.col("value")), F.lit(False)).alias("passed")))
    return reduce(DataFrame.unionByName, parts)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct keys; a NULL key counts as a violation."""
    return df.agg(F.count(F.lit(1)) - F.count_distinct(key))


def marketplace_checks(m) -> list[Check]:
    """The eleven checks over the clean layer and the star schema."""
    lines = m.clean_order_lines
    return [
        Check("orders_not_empty", count_rows(m.clean_orders), lambda v: v > 0),
        Check("orders_unique", duplicate_keys(m.clean_orders, "order_id"), lambda v: v == 0),
        Check("reviews_one_per_order", duplicate_keys(m.clean_reviews, "order_id"), lambda v: v == 0),
        Check("lines_without_order", count_rows(orphans(lines, m.clean_orders, "order_id")), lambda v: v == 0),
        Check("lines_without_product", count_rows(orphans(lines, m.clean_products, "product_id")),
              lambda v: v == 0),
        Check("lines_without_seller", count_rows(orphans(lines, m.clean_merchants, "seller_id")),
              lambda v: v == 0),
        Check("scores_out_of_range",
              m.clean_reviews.agg(F.count_if(~F.col("review_score").between(1, 5))), lambda v: v == 0),
        Check("negative_prices", lines.agg(F.count_if(F.col("price") < 0)), lambda v: v == 0),
        Check("pct_buyers_with_position", buyers_with_position(m.clean_buyers, m.geo_centroids),
              lambda v: v >= 99),
        Check("gmv_difference", gmv_difference(m.fact_sales, m.fact_orders), lambda v: v < 0.01),
        Check("bridge_residual",
              payment_bridge(m.fact_orders, m.fact_payments).select(F.abs("residual")), lambda v: v < 0.01),
    ]


def buyers_with_position(buyers: DataFrame, geo: DataFrame) -> DataFrame:
    """Percentage of buyer rows whose zip prefix has a position."""
    known = geo.select(F.col("zip_prefix").alias("__z")).where(F.col("__z").isNotNull())
    joined = buyers.join(known, buyers["zip_prefix"] == known["__z"], "left")
    return joined.agg(100 * F.avg(F.col("__z").isNotNull().cast("double")))


def gmv_difference(fact_sales: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Absolute difference of line-grain and order-grain GMV."""
    items = fact_sales.agg(F.sum("total_value")).scalar()
    orders = fact_orders.agg(F.sum("order_value").alias("o"))
    return orders.select(F.abs(items - F.col("o")))


class QualityGateError(RuntimeError):
    """Raised after the results are recorded, naming every failed check."""


def run_gate(
    spark: SparkSession,
    checks: Sequence[Check],
    warehouse: Warehouse,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Evaluate all checks, append them to the history under one run time, then enforce.

    The results are collected once (one row per check), appended with a
    shared timestamp, and only then is an error raised listing each failure.
    """
    results = check_results(checks).collect()
    run_ts = run_ts or dt.datetime.now()
    rows = [(run_ts, r["check_name"], r["value"], bool(r["passed"])) for r in results]
    recorded = spark.createDataFrame(rows, HISTORY_SCHEMA)
    warehouse.append(recorded, HISTORY_LAYER, HISTORY_TABLE)
    out = recorded.select("check_name", "value", "passed")
    failed = [r[1] for r in rows if not r[3]]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(failed)}")
    return out


def gate_findings(m) -> DataFrame:
    """The order lines and orders behind the gate's reference and money checks.

    Each check's rows add up to its value: their number for the three
    reference checks, the absolute sum of ``amount`` for the two money checks.
    """
    lines, facts = m.clean_order_lines, m.fact_orders
    parents = {"lines_without_order": (m.clean_orders, "order_id"), "lines_without_product": (m.clean_products, "product_id"),
               "lines_without_seller": (m.clean_merchants, "seller_id")}
    found = [orphans(lines, parent, key).select(F.lit(name).alias("check_name"), "order_id", "order_item_id", F.col("price").alias("amount"))
             for name, (parent, key) in parents.items()]
    totals = m.fact_sales.groupBy("order_id").agg(F.sum("total_value").alias("items"))
    gap = F.coalesce("order_value", F.lit(0)) - F.coalesce("items", F.lit(0))
    unvalued = (F.col("items_qty") > 0) & F.col("order_value").isNull() & (F.col("paid_value") != 0)
    orders = {"gmv_difference": facts.join(totals, "order_id", "left").withColumn("amount", gap).where("amount != 0"),
              "bridge_residual": facts.where(unvalued).withColumn("amount", -F.col("paid_value"))}
    found += [rows.select(F.lit(name).alias("check_name"), "order_id", F.lit(None).cast("int").alias("order_item_id"), "amount")
              for name, rows in orders.items()]
    return reduce(DataFrame.unionByName, [f.withColumn("amount", F.col("amount").cast("decimal(24,2)")) for f in found])


def check_star_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for the dimension primary keys and fact foreign keys."""
    parts = []
    for name, kind, table, column, parent in STAR_KEYS:
        df = tables[table]
        if kind == "primary":
            # NULL keys, plus rows beyond the distinct non-NULL keys
            value = df.agg(F.count_if(F.col(column).isNull()) + F.count(F.lit(1)) - F.count_distinct(column))
        else:
            value = count_rows(orphans(df, tables[parent], column))
        parts.append(value.select(F.lit(name).alias("constraint_name"), F.lit(kind).alias("kind"),
                                  F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                  F.col(value.columns[0]).cast("bigint").alias("violations")))
    return reduce(DataFrame.unionByName, parts)
