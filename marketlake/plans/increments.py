"""Keep the order fact up to date from newly landed rows only.

Rows are applied in batches, one per calendar month of landing. A batch finds
the orders that its rows touch, rebuilds just these from everything landed so
far, and stores those that differ from before. The fact is the newest stored
row of every order, so a batch writes in proportion to what it changes.

A batch counts once its line is in the commit table. Each line names the one
before it: after a stop the next run goes on behind the last complete batch,
and if rows landed late in a month already applied, that month and those
after it are applied anew.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketlake.operators import dedupe_latest
from marketlake.plans import cleaning, star
from marketlake.sources.warehouse import Warehouse

LAYER = "increments"
SOURCES = ("shop_orders", "buyers", "order_lines", "order_payments", "order_reviews")
FIGURES = "month date, landed_rows long, new_orders long, changed_orders long, removed_orders long, total_orders long"
COMMITS = f"commit string, previous string, {FIGURES}"
LANDED = cleaning.LANDED


def landed_months(raw: dict[str, DataFrame]) -> list[Row]:
    """(month, landed_rows) of all five sources together, oldest first."""
    parts = [raw[n].groupBy(F.trunc(LANDED, "month").alias("month")).agg(F.count(F.lit(1)).alias("n")) for n in SOURCES]
    return (reduce(DataFrame.union, parts).groupBy("month").agg(F.sum("n").alias("landed_rows")).orderBy("month").collect())


def finished_batches(warehouse: Warehouse, months: list[Row]) -> list[Row]:
    """The unbroken chain of commits whose months hold the same number of landed rows as now."""
    if not warehouse.exists(LAYER, "commits"):
        return []
    follower = {}
    for row in warehouse.read(LAYER, "commits").collect():  # one line per batch
        follower[row.previous, row.month, row.landed_rows] = row
    chain: list[Row] = []
    for month in months:
        row = follower.get((chain[-1].commit if chain else "", month.month, month.landed_rows))
        if row is None:
            break
        chain.append(row)
    return chain


def touched_orders(raw: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Orders with a row of their own, or of their buyer, that landed from ``start`` to before ``end``."""
    def landed(name: str) -> DataFrame:
        return raw[name].where((F.col(LANDED) >= F.lit(start)) & (F.col(LANDED) < F.lit(end)))

    own = [landed(n).select("order_id") for n in SOURCES if n != "buyers"]
    buyers = landed("buyers").select("customer_id").distinct()
    theirs = raw["shop_orders"].where(F.col(LANDED) < F.lit(end)).join(buyers, "customer_id", "left_semi").select("order_id")
    return reduce(DataFrame.union, [*own, theirs]).where(F.col("order_id").isNotNull()).distinct()


def rebuilt_orders(raw: dict[str, DataFrame], touched: DataFrame, end: dt.date) -> DataFrame:
    """The order fact of the ``touched`` orders, from all rows landed before ``end``."""
    known = {n: raw[n].where(F.col(LANDED) < F.lit(end)) for n in SOURCES}
    own = {n: known[n].join(touched, "order_id", "left_semi") for n in SOURCES if n != "buyers"}
    customers = own["shop_orders"].select("customer_id").distinct()
    return star.fact_orders(
        cleaning.clean_orders(own["shop_orders"]), cleaning.clean_buyers(known["buyers"].join(customers, "customer_id", "left_semi")),
        cleaning.clean_order_lines(own["order_lines"]), cleaning.clean_payments(own["order_payments"]),
        cleaning.clean_reviews(own["order_reviews"]))


def stored_changes(warehouse: Warehouse, chain: list[Row]) -> DataFrame | None:
    """All stored rows of these batches, with the number of their batch."""
    if not chain:
        return None
    return warehouse.spark.read.parquet(*[warehouse.path(LAYER, row.commit) for row in chain])


def newest(changes: DataFrame) -> DataFrame:
    """Each order as its latest batch left it, without removed ones."""
    return dedupe_latest(changes, ["order_id"], ["batch"]).where("change != 'removed'").drop("batch", "change")


def order_fact(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame | None:
    """The order fact after the last finished batch; None before the first."""
    changes = stored_changes(warehouse, finished_batches(warehouse, landed_months(raw)))
    return None if changes is None else newest(changes)


def apply_batch(warehouse: Warehouse, raw: dict[str, DataFrame], month: Row, chain: list[Row]) -> Row:
    """Store what the month's rows change in the fact, then commit the batch."""
    spark, commit = warehouse.spark, f"batch-{month.month:%Y-%m}-{uuid.uuid4().hex}"
    start, end = month.month, (month.month + dt.timedelta(days=31)).replace(day=1)
    touched = warehouse.overwrite(touched_orders(raw, start, end), LAYER, f"{commit}-touched")
    new = rebuilt_orders(raw, touched, end)
    columns = [c for c in new.columns if c != "order_id"]
    changes = stored_changes(warehouse, chain)
    old = (newest(changes.join(touched, "order_id", "left_semi")) if changes is not None
           else spark.createDataFrame([], new.schema))
    new, old = (t.select("order_id", F.struct(*columns).alias(n)) for t, n in ((new, "new"), (old, "old")))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "removed")
              .when(~F.col("new").eqNullSafe(F.col("old")), "changed"))
    differing = new.join(old, "order_id", "full").withColumn("change", change).where("change is not null")
    stored = warehouse.overwrite(differing.select("order_id", "new.*", "change", F.lit(len(chain)).alias("batch")), LAYER, commit)
    counts = dict(stored.groupBy("change").count().collect())
    gained, changed, lost = (counts.get(kind, 0) for kind in ("new", "changed", "removed"))
    line = Row(commit=commit, previous=chain[-1].commit if chain else "", month=month.month, landed_rows=month.landed_rows,
               new_orders=gained, changed_orders=changed, removed_orders=lost,
               total_orders=(chain[-1].total_orders if chain else 0) + gained - lost)
    warehouse.append(spark.createDataFrame([line], COMMITS), LAYER, "commits")
    return line


def refresh_increments(warehouse: Warehouse, raw: dict[str, DataFrame]) -> DataFrame:
    """Apply every month that is not applied yet; report the changes of all batches.

    One run at a time may refresh a warehouse.
    """
    months = landed_months(raw)
    chain = finished_batches(warehouse, months)
    for month in months[len(chain):]:
        chain.append(apply_batch(warehouse, raw, month, chain))
    return warehouse.spark.createDataFrame([tuple(row)[2:] for row in chain], FIGURES)
