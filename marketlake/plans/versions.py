"""How each order was known over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.plans.cleaning import LANDED, typed_orders

ORDER_COLUMNS = ("customer_id", "order_status", "purchase_ts", "approved_ts", "delivered_ts", "estimated_delivery_ts",
                 "delivery_delay_days")


def changed_versions(rows: DataFrame, key: str, at: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per run of equal ``columns`` in the order of ``at``, with its number and period.

    A row that repeats the values before it starts no version, so copies and
    unchanged re-sends vanish, and a return to earlier values counts as a change.
    ``valid_to`` is NULL for the current version. All rows of a key share a
    task: the key must have a bounded number of landings.
    """
    ordered = Window.partitionBy(key).orderBy(at, *columns)
    values = F.struct(*columns)
    first = F.row_number().over(ordered) == 1
    starts = rows.withColumn("starts", first | ~values.eqNullSafe(F.lag(values).over(ordered))).where("starts")
    return starts.select(
        key, F.row_number().over(ordered).alias("version"), *columns, F.col(at).alias("valid_from"),
        F.lead(at).over(ordered).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """One row per changed version of each order, typed like the clean orders, with its validity period."""
    rows = typed_orders(raw_orders.where(F.col("order_id").isNotNull()), LANDED)
    return changed_versions(rows, "order_id", LANDED, ORDER_COLUMNS)
