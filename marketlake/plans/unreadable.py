"""Source values that cleaning drops or blanks, for the source to mend."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import parse_timestamp, safe_decimal, safe_double, safe_int
from marketlake.plans.cleaning import LANDED, LAT_RANGE, LNG_RANGE


def _time(c: str) -> Column:
    return parse_timestamp(c).isNotNull()


def _whole(c: str) -> Column:
    return safe_int(c).isNotNull()


def _amount(c: str) -> Column:
    return safe_decimal(c).isNotNull()


# Per table and column: whether a value can be used, and what is lost if not, the 'row' or the 'value'.
RULES = {
    "shop_orders": {c: (_time, "value") for c in (
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date")},
    "order_lines": {"order_item_id": (_whole, "value"), "shipping_limit_date": (_time, "value"),
                    "price": (lambda c: safe_decimal(c) >= 0, "row"), "freight_value": (_amount, "value")},
    "order_payments": {"payment_sequential": (_whole, "value"), "payment_installments": (lambda c: safe_int(c) >= 1, "value"),
                       "payment_value": (_amount, "value")},
    "order_reviews": {"review_score": (lambda c: safe_int(c).between(1, 5), "row"), "review_creation_date": (_time, "value"),
                      "review_answer_timestamp": (_time, "value")},
    "products": {c: (_whole, "value") for c in (
        "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g", "product_length_cm",
        "product_height_cm", "product_width_cm")},
    "geo_points": {"geolocation_lat": (lambda c: safe_double(c).between(*LAT_RANGE), "row"),
                   "geolocation_lng": (lambda c: safe_double(c).between(*LNG_RANGE), "row")},
}


def unreadable_values(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every unusable value exactly as it landed, with its rows and the period in which it landed; NULL is no value."""
    parts = []
    for table, rules in RULES.items():
        found = F.array(*[F.when(~F.coalesce(usable(c), F.lit(False)), F.struct(
            F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(effect).alias("effect"))) for c, (usable, effect) in rules.items()])
        listed = raw[table].select(LANDED, F.explode(F.filter(found, lambda f: f["value"].isNotNull())).alias("f"))
        parts.append(listed.groupBy(F.lit(table).alias("table_name"), "f.column_name", "f.value", "f.effect").agg(
            F.count(F.lit(1)).alias("rows"), F.min(LANDED).alias("first_landed_at"), F.max(LANDED).alias("last_landed_at")))
    return reduce(DataFrame.unionByName, parts)
