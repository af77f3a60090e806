"""Sales figures with all subtotals, and the return of buyers by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLOSED = ("canceled", "unavailable")
MONEY = "decimal(23,2)"


def sales_cube(fact_sales: DataFrame, fact_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, GMV, lateness and reviews per month, state and category; a NULL stands for all values together.

    Lines are first summed per order and category, and per order. An order is
    then one row at each level, so its lateness and review count once and only
    customers need a distinct count.
    """
    kept = fact_sales.where(~F.col("order_status").isin(*CLOSED) & F.col("date_key").isNotNull())
    named = kept.join(products.select("product_id", "category"), "product_id", "left").groupBy(
        "order_id", "customer_unique_id", F.trunc("date_key", "month").alias("month"),
        F.coalesce("category", F.lit("unknown")).alias("category")).agg(F.sum("total_value").alias("gmv"))
    by_category = (named.join(customers.select("customer_unique_id", "state"), "customer_unique_id", "left")
                   .join(fact_orders.select("order_id", "is_late", "review_score"), "order_id", "left"))
    same = ["order_id", "customer_unique_id", "month", "state", "is_late", "review_score"]
    by_order = by_category.groupBy(*same).agg(F.sum("gmv").alias("gmv")).withColumn("category", F.lit(None).cast("string"))
    figures = [F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_unique_id").alias("customers"),
               F.coalesce(F.sum("gmv"), F.lit(0)).cast(MONEY).alias("gmv"),
               (100 * F.avg(F.col("is_late").cast("double"))).alias("pct_late"), F.avg("review_score").alias("avg_review")]
    levels = [["month", "state"], ["month"], ["state"], []]
    keys = ["month", "state", "category"]
    cubes = [rows.groupingSets([[*level, "category"] for level in levels], *keys).agg(*figures) for rows in (by_category, by_order)]
    return cubes[0].unionByName(cubes[1]).select(*keys, "orders", "customers", "gmv", "pct_late", "avg_review")


def customer_cohorts(fact_orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who ordered again, how often and for how much."""
    kept = fact_orders.where(~F.col("order_status").isin(*CLOSED) & F.col("date_key").isNotNull())
    monthly = kept.groupBy("customer_unique_id", F.trunc("date_key", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("gmv"))
    first = monthly.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    cells = monthly.join(first, "customer_unique_id").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(33,2)").alias("gmv"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("share"),
        "orders", "gmv")
