"""Clean layer: typed, deduplicated tables built from the raw landings.

Every builder drops rows without an id, applies its validity filters and
only then keeps the newest version per key, so an invalid newer row never
hides a valid older one. Versions are ordered by ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import (
    clean_text,
    days_between,
    normalize_city,
    normalize_code,
    pad_key,
    parse_timestamp,
    safe_decimal,
    safe_double,
    safe_int,
)
from marketlake.operators import dedupe_latest, group_mode, lookup_with_fallback

LANDED = "landed_at"
# In-country bounding box for geolocation points (latitude, longitude), bounds included.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)
UNKNOWN_CATEGORY = "unknown"


def typed_orders(rows: DataFrame, *keep: str) -> DataFrame:
    """Raw order rows with a trimmed lower-case status, four times and the delay in calendar days, and columns to ``keep``."""
    typed = rows.select(
        "order_id",
        "customer_id",
        normalize_code("order_status").alias("order_status"),
        parse_timestamp("order_purchase_timestamp").alias("purchase_ts"),
        parse_timestamp("order_approved_at").alias("approved_ts"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_ts"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_delivery_ts"),
        *keep,
    )
    return typed.withColumn("delivery_delay_days", days_between("delivered_ts", "estimated_delivery_ts"))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """The newest version of each order, typed."""
    src = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_customer_date", "order_estimated_delivery_date", LANDED,
    )
    return typed_orders(dedupe_latest(src, ["order_id"], [LANDED]))


def _address(prefix: str) -> list:
    return [
        pad_key(f"{prefix}_zip_code_prefix").alias("zip_prefix"),
        normalize_city(f"{prefix}_city").alias("city"),
        normalize_code(f"{prefix}_state", "upper").alias("state"),
    ]


def clean_buyers(raw_buyers: DataFrame) -> DataFrame:
    """One row per order-level customer id with a normalised address."""
    src = raw_buyers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state", LANDED,
    )
    latest = dedupe_latest(src, ["customer_id"], [LANDED])
    return latest.select("customer_id", "customer_unique_id", *_address("customer"))


def clean_merchants(raw_merchants: DataFrame) -> DataFrame:
    """One row per seller with a normalised address."""
    src = raw_merchants.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", LANDED,
    )
    latest = dedupe_latest(src, ["seller_id"], [LANDED])
    return latest.select("seller_id", *_address("seller"))


def clean_order_lines(raw_lines: DataFrame) -> DataFrame:
    """One row per (order, line number) with decimal money; unreadable or negative prices drop the line."""
    typed = raw_lines.select(
        "order_id",
        safe_int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_ts"),
        safe_decimal("price").alias("price"),
        safe_decimal("freight_value").alias("freight_value"),
        LANDED,
    ).where(F.col("order_id").isNotNull() & (F.col("price") >= 0))
    latest = dedupe_latest(typed, ["order_id", "order_item_id"], [LANDED])
    return latest.select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_ts",
                         "price", "freight_value")


def clean_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per (order, payment number) without undefined types; installments at least 1."""
    inst = safe_int("payment_installments")
    typed = raw_payments.select(
        "order_id",
        safe_int("payment_sequential").alias("payment_sequential"),
        normalize_code("payment_type").alias("payment_type"),
        F.when(inst.isNull() | (inst < 1), F.lit(1)).otherwise(inst).alias("installments"),
        safe_decimal("payment_value").alias("payment_value"),
        LANDED,
    ).where(
        F.col("order_id").isNotNull() & F.col("payment_type").isNotNull()
        & (F.col("payment_type") != "not_defined")
    )
    latest = dedupe_latest(typed, ["order_id", "payment_sequential"], [LANDED])
    return latest.select("order_id", "payment_sequential", "payment_type", "installments", "payment_value")


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One valid review per order: the latest answered one, comments on one line."""
    typed = raw_reviews.select(
        "review_id",
        "order_id",
        safe_int("review_score").alias("review_score"),
        clean_text("review_comment_title").alias("comment_title"),
        clean_text("review_comment_message", one_line=True).alias("comment_message"),
        parse_timestamp("review_creation_date").alias("created_ts"),
        parse_timestamp("review_answer_timestamp").alias("answered_ts"),
        LANDED,
    ).where(F.col("order_id").isNotNull() & F.col("review_score").between(1, 5))
    latest = dedupe_latest(typed, ["order_id"], ["answered_ts", LANDED, "review_id"])
    return latest.select("review_id", "order_id", "review_score", "comment_title", "comment_message",
                         "created_ts", "answered_ts")


def clean_products(raw_products: DataFrame, category_names: DataFrame) -> DataFrame:
    """One row per product with an English category and seven integer attributes."""
    src = raw_products.where(F.col("product_id").isNotNull()).select(
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm", LANDED,
    )
    latest = dedupe_latest(src, ["product_id"], [LANDED])
    named = lookup_with_fallback(latest, category_names, "product_category_name", "product_category_name",
                                 "product_category_name_english", "category", UNKNOWN_CATEGORY)
    return named.select(
        "product_id",
        "category",
        safe_int("product_name_lenght").alias("name_length"),
        safe_int("product_description_lenght").alias("description_length"),
        safe_int("product_photos_qty").alias("photos_qty"),
        safe_int("product_weight_g").alias("weight_g"),
        safe_int("product_length_cm").alias("length_cm"),
        safe_int("product_height_cm").alias("height_cm"),
        safe_int("product_width_cm").alias("width_cm"),
    )


def geo_centroids(raw_geo: DataFrame) -> DataFrame:
    """One position per zip prefix: mean of in-country points, modal city and state.

    The busiest prefix holds a large share of all points; the grouped
    aggregate combines partially in every task before the shuffle, so that
    prefix never reaches one task as raw rows.
    """
    pts = raw_geo.select(
        pad_key("geolocation_zip_code_prefix").alias("zip_prefix"),
        safe_double("geolocation_lat").alias("lat"),
        safe_double("geolocation_lng").alias("lng"),
        normalize_city("geolocation_city").alias("city"),
        normalize_code("geolocation_state", "upper").alias("state"),
    ).where(F.col("lat").between(*LAT_RANGE) & F.col("lng").between(*LNG_RANGE))
    return pts.groupBy("zip_prefix").agg(
        F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng"),
        group_mode("city").alias("city"),
        group_mode("state").alias("state"),
    )


CLEAN_TABLES = (
    "clean_orders",
    "clean_buyers",
    "clean_merchants",
    "clean_order_lines",
    "clean_payments",
    "clean_reviews",
    "clean_products",
    "geo_centroids",
)


def build_clean(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight clean tables from the raw (or landing) tables, as lazy plans."""
    return {
        "clean_orders": clean_orders(raw["shop_orders"]),
        "clean_buyers": clean_buyers(raw["buyers"]),
        "clean_merchants": clean_merchants(raw["merchants"]),
        "clean_order_lines": clean_order_lines(raw["order_lines"]),
        "clean_payments": clean_payments(raw["order_payments"]),
        "clean_reviews": clean_reviews(raw["order_reviews"]),
        "clean_products": clean_products(raw["products"], raw["category_names"]),
        "geo_centroids": geo_centroids(raw["geo_points"]),
    }
