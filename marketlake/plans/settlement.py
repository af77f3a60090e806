"""Monthly settlement with the sellers: delivered sales after commission and fees, against payouts.

A line is priced by the terms that held on its purchase date. A seller has few
versions of its terms, so they travel as one sorted list per seller: the
join keeps one row per line however many versions there are, and a seller
with a large share of all lines can be split among tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import normalize_code, safe_decimal
from marketlake.operators import dedupe_latest

LANDED = "landed_at"
AMOUNT = "decimal(22,2)"
SUMS = ("gross", "commission", "fees", "due", "paid", "balance")


def parse_day(c: str) -> F.Column:
    """The date of 'yyyy-MM-dd' text, NULL for anything else."""
    return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col(c).try_cast("date"))


def clean_terms(raw_terms: DataFrame) -> DataFrame:
    """The newest readable version of each seller's terms per start date."""
    typed = raw_terms.select("seller_id", parse_day("valid_from").alias("valid_from"),
                             safe_decimal("commission_pct", "decimal(7,2)").alias("commission_pct"),
                             safe_decimal("line_fee").alias("line_fee"), LANDED).dropna()
    return dedupe_latest(typed, ["seller_id", "valid_from"], [LANDED]).drop(LANDED)


def clean_payouts(raw_payouts: DataFrame) -> DataFrame:
    """The newest readable version of each payout, with the first day of its month."""
    month = F.when(F.col("settlement_month").rlike(r"^\d{4}-\d{2}$"), F.concat("settlement_month", F.lit("-01")).try_cast("date"))
    typed = raw_payouts.select("payout_id", "seller_id", month.alias("month"), safe_decimal("payout_amount").alias("amount"),
                               normalize_code("payout_status").alias("status"), LANDED).dropna(subset=["payout_id", "month", "amount"])
    return dedupe_latest(typed, ["payout_id"], [LANDED]).drop(LANDED)


def with_terms(lines: DataFrame, terms: DataFrame, day: str) -> DataFrame:
    """Add ``terms`` (a struct) that were the seller's latest on the line's ``day``; NULL before the first."""
    listed = terms.groupBy("seller_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "commission_pct", "line_fee"))).alias("versions"))
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col(day))
    return lines.join(listed, "seller_id", "left").withColumn("terms", F.try_element_at(begun, F.lit(-1))).drop("versions")


def seller_settlement(lines: DataFrame, orders: DataFrame, raw_terms: DataFrame, raw_payouts: DataFrame) -> DataFrame:
    """One row per seller and month with delivered lines or payouts; lines without terms are counted apart."""
    delivered = orders.where((F.col("order_status") == "delivered") & F.col("delivered_ts").isNotNull()).select(
        "order_id", F.trunc("delivered_ts", "month").alias("month"), F.to_date("purchase_ts").alias("day"))
    priced = with_terms(lines.join(delivered, "order_id"), clean_terms(raw_terms), "day").withColumn(
        "gross", F.col("price") + F.coalesce("freight_value", F.lit(0)))
    commission = F.round(F.col("price") * F.col("terms.commission_pct") / 100, 2)
    known = F.col("terms").isNotNull()
    sales = priced.groupBy("seller_id", "month").agg(
        F.count_if(known).alias("lines"), F.count_if(~known).alias("unpriced_lines"),
        F.sum(F.when(known, F.col("gross"))).alias("gross"), F.sum(commission).alias("commission"),
        F.sum("terms.line_fee").alias("fees"))
    payouts = clean_payouts(raw_payouts).where("status = 'paid'").groupBy("seller_id", "month").agg(F.sum("amount").alias("paid"))
    both = sales.join(payouts, ["seller_id", "month"], "full")
    filled = both.select("seller_id", "month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "unpriced_lines")],
                         *[F.coalesce(c, F.lit(0)).cast(AMOUNT).alias(c) for c in ("gross", "commission", "fees", "paid")])
    due = F.col("gross") - F.col("commission") - F.col("fees")
    full = filled.withColumn("due", due.cast(AMOUNT)).withColumn("balance", (due - F.col("paid")).cast(AMOUNT))
    return full.select("seller_id", "month", "lines", "unpriced_lines", *[F.col(c) for c in SUMS])
