"""Star schema: calendar, customer, seller and product dimensions and three facts.

Children are aggregated to the order grain before they are joined, so an
order with several lines and several payments never multiplies one sum by
the other child's row count. Joins on ``order_id`` share one hash
partitioning, so the chain of order-grain joins shuffles each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import calendar_parts, days_between

# Days that dim_date always covers: the marketplace's first trading years.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"


def positions(geo: DataFrame) -> DataFrame:
    """Zip-prefix positions to join; Spark broadcasts them where their measured size allows it."""
    return geo.select("zip_prefix", "lat", "lng")


def dim_date(orders: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per calendar day with year, quarter, month, names, weekday (Sunday = 1), weekend flag.

    Covers ``start`` to ``end``, and grows to whole years until every purchase has its day.
    """
    year = F.trunc("purchase_ts", "year")
    span = orders.agg(F.least(F.to_date(F.lit(start)), F.min(year)).alias("first"),
                      F.greatest(F.to_date(F.lit(end)), F.date_sub(F.add_months(F.max(year), 12), 1)).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date_key"))
    return days.select("date_key", *[c.alias(n) for n, c in calendar_parts("date_key").items()])


def dim_customer(buyers: DataFrame, orders: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per person: address of the latest order, position, first purchase, order count."""
    matched = buyers.join(orders.select("order_id", "customer_id", "purchase_ts"), "customer_id")
    latest = F.max(F.struct("purchase_ts", "order_id", "zip_prefix", "city", "state"))
    people = matched.groupBy("customer_unique_id").agg(
        latest.alias("__last"),
        F.min("purchase_ts").alias("first_purchase_ts"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    people = people.select(
        "customer_unique_id",
        F.col("__last.zip_prefix").alias("zip_prefix"),
        F.col("__last.city").alias("city"),
        F.col("__last.state").alias("state"),
        "first_purchase_ts",
        "total_orders",
    )
    placed = people.join(positions(geo), "zip_prefix", "left")
    return placed.select(
        "customer_unique_id", "zip_prefix", "city", "state", "lat", "lng", "first_purchase_ts",
        "total_orders", (F.col("total_orders") > 1).alias("is_repeat_customer"),
    )


def dim_seller(sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Each clean seller with the position of its zip prefix when known."""
    placed = sellers.join(positions(geo), "zip_prefix", "left")
    return placed.select("seller_id", "zip_prefix", "city", "state", "lat", "lng")


def dim_product(products: DataFrame) -> DataFrame:
    """Clean products plus package volume (64-bit; NULL when a side is NULL)."""
    volume = (F.col("length_cm").cast("long") * F.col("height_cm").cast("long")
              * F.col("width_cm").cast("long"))
    return products.withColumn("volume_cm3", volume)


def _known_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders whose customer has a buyer row, with the person and purchase date."""
    return orders.join(buyers.select("customer_id", "customer_unique_id"), "customer_id").select(
        "order_id", "customer_unique_id", F.to_date("purchase_ts").alias("date_key"), "order_status",
        "purchase_ts", "delivered_ts", "delivery_delay_days",
    )


def fact_sales(lines: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Line grain: each clean line of a known order and buyer, with its line total."""
    known = _known_orders(orders, buyers).select("order_id", "customer_unique_id", "date_key", "order_status")
    joined = lines.join(known, "order_id")
    return joined.select(
        "order_id", "order_item_id", "customer_unique_id", "seller_id", "product_id", "date_key",
        "order_status", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_value"),
    )


def order_line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line count, distinct sellers, summed price and freight."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_qty"),
        F.count_distinct("seller_id").alias("sellers_qty"),
        F.sum("price").alias("items_value"),
        F.sum("freight_value").alias("freight_value"),
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: amount paid, type of the largest payment, most installments, payment count."""
    largest = F.max(F.when(F.col("payment_value").isNotNull(),
                           F.struct("payment_value", "payment_sequential", "payment_type")))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_value"),
        largest.getField("payment_type").alias("main_payment_type"),
        F.max("installments").alias("max_installments"),
        F.count(F.lit(1)).alias("payments_qty"),
    )


def fact_orders(
    orders: DataFrame,
    buyers: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Order grain: line, payment, delivery and review measures; NULL where a child is missing."""
    known = _known_orders(orders, buyers)
    joined = (known
              .join(order_line_totals(lines), "order_id", "left")
              .join(order_payment_totals(payments), "order_id", "left")
              .join(reviews.select("order_id", "review_score"), "order_id", "left"))
    return joined.select(
        "order_id", "customer_unique_id", "date_key", "order_status",
        "items_qty", "sellers_qty", "items_value", "freight_value",
        (F.col("items_value") + F.col("freight_value")).alias("order_value"),
        "paid_value", "main_payment_type", "max_installments", "payments_qty",
        days_between("delivered_ts", "purchase_ts").alias("delivery_days"),
        "delivery_delay_days",
        (F.col("delivery_delay_days") > 0).alias("is_late"),
        "review_score",
        (F.col("review_score") <= 2).alias("is_bad_review"),
    )


def fact_payments(payments: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Payment grain, dated by purchase, with the value per installment (half away from zero)."""
    known = _known_orders(orders, buyers).select("order_id", "customer_unique_id", "date_key")
    joined = payments.join(known, "order_id")
    per_installment = F.round(F.col("payment_value") / F.col("installments"), 2).cast("decimal(13,2)")
    return joined.select(
        "order_id", "payment_sequential", "customer_unique_id", "date_key", "payment_type",
        "installments", "payment_value", per_installment.alias("installment_value"),
    )


# Informational keys of the star schema: (constraint, kind, table, column, parent table).
STAR_KEYS = (
    ("pk_customer", "primary", "dim_customer", "customer_unique_id", None),
    ("pk_seller", "primary", "dim_seller", "seller_id", None),
    ("pk_product", "primary", "dim_product", "product_id", None),
    ("pk_date", "primary", "dim_date", "date_key", None),
    ("fk_sales_customer", "foreign", "fact_sales", "customer_unique_id", "dim_customer"),
    ("fk_sales_seller", "foreign", "fact_sales", "seller_id", "dim_seller"),
    ("fk_sales_product", "foreign", "fact_sales", "product_id", "dim_product"),
    ("fk_sales_date", "foreign", "fact_sales", "date_key", "dim_date"),
    ("fk_orders_customer", "foreign", "fact_orders", "customer_unique_id", "dim_customer"),
    ("fk_orders_date", "foreign", "fact_orders", "date_key", "dim_date"),
)
