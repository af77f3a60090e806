"""What buyers complain about when an order has several items, against orders with one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import normalize_city


def message_terms(message: str) -> F.Column:
    """The distinct runs of letters a to z and digits of a text, after folding case and accents."""
    return F.filter(F.array_distinct(F.split(normalize_city(message), "[^a-z0-9]+")), lambda t: t != "")


def complaint_terms(reviews: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per term the complaints (1 or 2 stars, with a message) that hold it, for orders with several items and with one."""
    complaints = (reviews.where(F.col("review_score").isin(1, 2) & F.col("comment_message").isNotNull())
                  .select("order_id", "comment_message")
                  .join(fact_orders.where("items_qty > 0").select("order_id", (F.col("items_qty") > 1).alias("multi")), "order_id"))
    kinds = {"multi": F.col("multi"), "single": ~F.col("multi")}
    totals = {kind: complaints.agg(F.count_if(is_kind)).scalar() for kind, is_kind in kinds.items()}
    terms = complaints.select("multi", F.explode(message_terms("comment_message")).alias("term"))
    counts = terms.groupBy("term").agg(*[F.count_if(is_kind).alias(f"{kind}_complaints") for kind, is_kind in kinds.items()])
    shares = counts.withColumns({f"{kind}_share": F.try_divide(f"{kind}_complaints", total) for kind, total in totals.items()})
    return shares.withColumn("share_gap", F.col("multi_share") - F.col("single_share"))
