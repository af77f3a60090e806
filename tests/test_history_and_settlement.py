"""Order versions, seller settlement and increments on a few made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake.plans import settlement, versions
from marketlake.plans.cleaning import clean_orders

ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
          "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, "
          "landed_at timestamp_ntz")


def day(n, month=1):
    return dt.datetime(2018, month, n)


def landing(order, status, at, delivered=None, customer="c", carrier=None):
    return (order, customer, status, "2018-01-01 10:00:00", None, carrier, delivered, "2018-01-20 00:00:00", at)


def test_order_versions(spark):
    rows = [
        landing("a", "shipped", day(2)), landing("a", "shipped", day(2)),  # a copy
        landing("a", " SHIPPED ", day(3), carrier="2018-01-02 00:00:00"),  # only case, padding and the carrier date differ
        landing("a", "delivered", day(9), "2018-01-08 09:00:00"),
        landing("a", "shipped", day(10)),  # back to the first values
        landing("b", "created", day(4), "N/A"), landing("b", "created", day(5)),  # unreadable and missing are the same
        landing(None, "created", day(4)),
    ]
    table = spark.createDataFrame(rows, ORDERS)
    got = versions.order_versions(table)
    brief = [tuple(r) for r in got.select("order_id", "version", "order_status", "valid_from", "valid_to", "is_current")
             .orderBy("order_id", "version").collect()]
    assert brief == [("a", 1, "shipped", day(2), day(9), False), ("a", 2, "delivered", day(9), day(10), False),
                     ("a", 3, "shipped", day(10), None, True), ("b", 1, "created", day(4), None, True)]
    current = got.where("is_current").select(clean_orders(table).columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, clean_orders(table).collect()))


def test_seller_settlement(spark):
    orders = spark.createDataFrame(
        [("o1", "delivered", day(31), day(3, 2)), ("o2", "delivered", day(1, 2), day(5, 2)), ("o3", "delivered", day(3), day(9)),
         ("o4", "shipped", day(3), day(9)), ("o5", "delivered", day(3), None)],
        "order_id string, order_status string, purchase_ts timestamp_ntz, delivered_ts timestamp_ntz")
    money = Decimal
    lines = spark.createDataFrame(
        [("o1", "s", money("10.05"), money("2.00")), ("o2", "s", money("10.05"), None), ("o3", "s", money("99.00"), money("1.00")),
         ("o4", "s", money("5.00"), None), ("o5", "s", money("5.00"), None), ("o2", "new", money("7.00"), None)],
        "order_id string, seller_id string, price decimal(12,2), freight_value decimal(12,2)")
    terms = spark.createDataFrame(
        [("s", "2018-01-10", "10.00", "1.00", day(1)), ("s", "2018-02-01", "99.00", "0.50", day(1)),
         ("s", "2018-02-01", "30.00", "0.50", day(2)),  # corrected later
         ("s", "2018-02-01", "n/a", "0.50", day(3)), ("s", "soon", "50.00", "0.00", day(9))],
        "seller_id string, valid_from string, commission_pct string, line_fee string, landed_at timestamp_ntz")
    payouts = spark.createDataFrame(
        [("p1", "s", "2018-02", "5.00", "scheduled", day(1, 3)), ("p1", "s", "2018-02", "6.00", " Paid", day(2, 3)),
         ("p2", "s", "2018-02", "4.00", "returned", day(2, 3)), ("p3", "idle", "2018-01", "3.00", "paid", day(2, 3))],
        "payout_id string, seller_id string, settlement_month string, payout_amount string, payout_status string, landed_at timestamp_ntz")
    got = {(r.seller_id, r.month): tuple(map(str, r[2:])) for r in settlement.seller_settlement(lines, orders, terms, payouts).collect()}
    jan, feb = dt.date(2018, 1, 1), dt.date(2018, 2, 1)
    assert got == {
        # terms from February on start with purchases of 1 February: commissions 1.01 (of 1.005) and 3.02 (of 3.015)
        ("s", feb): ("2", "0", "22.10", "4.03", "1.50", "16.57", "6.00", "10.57"),
        ("s", jan): ("0", "1", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
        ("new", feb): ("0", "1", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00"),
        ("idle", jan): ("0", "0", "0.00", "0.00", "0.00", "0.00", "3.00", "-3.00"),
    }
