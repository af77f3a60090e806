"""KPI tables and dashboard figures over the order and sales facts.

"Active" orders are those whose status is neither canceled nor
unavailable. Every KPI is a grouped aggregate, so Spark combines partial
results in each task before shuffling (busy months, sellers or states never
reach one task as raw rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import delay_band

INACTIVE_STATUSES = ("canceled", "unavailable")


def active(fact_orders: DataFrame) -> DataFrame:
    """Orders that count as business: not canceled and not unavailable."""
    return fact_orders.where(~F.col("order_status").isin(*INACTIVE_STATUSES))


def _order_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
        F.sum("order_value").cast("decimal(33,2)").alias("gmv"),
        F.round(F.avg("order_value"), 2).cast("decimal(24,2)").alias("aov"),
        F.round(100 * F.avg(F.col("is_late").cast("int")), 2).alias("pct_late"),
        F.round(F.avg("review_score"), 2).alias("avg_review"),
    ]


def kpi_monthly(fact_orders: DataFrame) -> DataFrame:
    """Per month of active orders: orders, people, GMV, average order value, % late, mean review."""
    return active(fact_orders).groupBy(F.trunc("date_key", "month").alias("month")).agg(*_order_measures())


def kpi_headline(fact_orders: DataFrame) -> DataFrame:
    """The monthly measures over the whole period, in one row."""
    return active(fact_orders).agg(*_order_measures())


def kpi_sellers(fact_sales: DataFrame, fact_orders: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller and state, every status: distinct orders, GMV, line-weighted mean delay and review."""
    lines = (fact_sales.select("order_id", "seller_id", "total_value")
             .join(fact_orders.select("order_id", "delivery_delay_days", "review_score"), "order_id"))
    # the state joins the totals, so a busy seller's lines are combined before any shuffle by seller
    totals = lines.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_value").alias("gmv"),
        F.round(F.avg("delivery_delay_days"), 1).alias("avg_delay_days"),
        F.round(F.avg("review_score"), 2).alias("avg_review"),
    )
    return totals.join(dim_seller.select("seller_id", "state"), "seller_id").select(
        "seller_id", "state", "orders", "gmv", "avg_delay_days", "avg_review")


def payment_mix(fact_payments: DataFrame) -> DataFrame:
    """Share of the total amount paid by payment type (the total is a scalar subquery)."""
    total = fact_payments.agg(F.sum("payment_value")).scalar()
    by_type = fact_payments.groupBy("payment_type").agg(F.sum("payment_value").alias("amount"))
    return by_type.select("payment_type", "amount",
                          F.try_divide(F.col("amount").cast("double"), total.cast("double")).alias("share"))


def delivery_by_state(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Mean delivery days per state of the person's latest address."""
    delivered = fact_orders.where(F.col("delivery_days").isNotNull()).select("customer_unique_id", "delivery_days")
    placed = delivered.join(dim_customer.select("customer_unique_id", "state"), "customer_unique_id")
    return placed.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def review_by_delay(fact_orders: DataFrame) -> DataFrame:
    """Mean review score per delivery-delay band (right-closed bands 1 to 7)."""
    rated = fact_orders.where(F.col("delivery_delay_days").isNotNull() & F.col("review_score").isNotNull())
    return rated.groupBy(delay_band("delivery_delay_days").alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("review_score").alias("avg_review"),
    )
