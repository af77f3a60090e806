"""Sales cube, cohorts and unreadable values on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

from marketlake.plans.sales_cube import customer_cohorts, sales_cube
from marketlake.plans.unreadable import RULES, unreadable_values

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def test_an_order_counts_once_in_its_totals(spark):
    sales = spark.createDataFrame(
        [("a", "p1", "x", dt.date(2018, 1, 5), "delivered", M("10.00")), ("a", "p1", "y", dt.date(2018, 1, 5), "delivered", M("5.00")),
         ("a", "p1", "y", dt.date(2018, 1, 5), "delivered", None), ("b", "p1", "gone", dt.date(2018, 2, 5), "shipped", M("1.00")),
         ("c", "p2", "x", dt.date(2018, 2, 5), "canceled", M("9.00")), ("d", "p2", "x", None, "created", M("9.00"))],
        "order_id string, customer_unique_id string, product_id string, date_key date, order_status string, total_value decimal(13,2)")
    orders = spark.createDataFrame([("a", True, 1), ("b", None, 4)], "order_id string, is_late boolean, review_score int")
    people = spark.createDataFrame([("p1", "SP"), ("p2", "RJ")], "customer_unique_id string, state string")
    products = spark.createDataFrame([("x", "toys"), ("y", "art")], "product_id string, category string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube(sales, orders, people, products).collect()}
    assert len(got) == 4 * (1 + 3) + 2  # total and three categories at four levels; each month is a level's second row
    assert got[None, None, None] == (2, 1, M("16.00"), 100.0, 2.5)
    assert got[JAN, "SP", None] == got[JAN, None, None] == (1, 1, M("15.00"), 100.0, 1.0)
    assert got[None, None, "art"] == (1, 1, M("5.00"), 100.0, 1.0)
    assert got[FEB, None, "unknown"] == (1, 1, M("1.00"), None, 4.0)


def test_cohorts(spark):
    day = dt.date
    orders = spark.createDataFrame(
        [("p", day(2018, 1, 31), "delivered", M("10.00")), ("p", day(2018, 1, 1), "shipped", None), ("p", day(2018, 2, 1), "shipped", M("4.00")),
         ("q", day(2018, 1, 9), "delivered", None), ("r", day(2018, 1, 9), "canceled", M("8.00")), ("r", day(2018, 2, 9), "created", M("8.00")),
         ("r", None, "created", M("8.00"))], "customer_unique_id string, date_key date, order_status string, order_value decimal(12,2)")
    got = sorted(tuple(r) for r in customer_cohorts(orders).collect())
    assert got == [(JAN, 0, 2, 2, 1.0, 3, M("10.00")), (JAN, 1, 2, 1, 0.5, 1, M("4.00")), (FEB, 0, 1, 1, 1.0, 1, M("8.00"))]


def test_unreadable_values(spark):
    good = {"price": "1.00", "freight_value": "0.00", "payment_value": "5", "review_score": "5", "geolocation_lat": "-23.5", "geolocation_lng": "-46.6"}
    odd = {"price": ["-1.00", "12,90", "", None], "review_score": ["0", "4.5"], "payment_installments": ["0", "3.0"], "order_item_id": ["x", "x"],
           "geolocation_lat": ["21.3"], "order_delivered_carrier_date": ["2017-02-30 10:00:00"], "product_weight_g": ["-"]}
    first = dt.datetime(2018, 1, 1)
    raw = {}
    for table, rules in RULES.items():
        usual = {c: good.get(c, "2018-01-01 00:00:00" if c.endswith(("date", "timestamp", "_at")) else "1") for c in rules}
        rows = [{**usual, "landed_at": first}]
        rows += [{**usual, c: v, "landed_at": first + dt.timedelta(days=n)} for c in rules for n, v in enumerate(odd.get(c, []))]
        schema = ", ".join(f"{c} string" for c in rules) + ", landed_at timestamp_ntz"
        raw[table] = spark.createDataFrame([tuple(r[c] for c in (*rules, "landed_at")) for r in rows], schema)
    got = {(r.column_name, r.value): (r.table_name, r.effect, r.rows, (r.last_landed_at - r.first_landed_at).days)
           for r in unreadable_values(raw).collect()}
    assert got == {
        ("price", "-1.00"): ("order_lines", "row", 1, 0), ("price", "12,90"): ("order_lines", "row", 1, 0), ("price", ""): ("order_lines", "row", 1, 0),
        ("review_score", "0"): ("order_reviews", "row", 1, 0), ("review_score", "4.5"): ("order_reviews", "row", 1, 0),
        ("payment_installments", "0"): ("order_payments", "value", 1, 0), ("payment_installments", "3.0"): ("order_payments", "value", 1, 0),
        ("order_item_id", "x"): ("order_lines", "value", 2, 1), ("geolocation_lat", "21.3"): ("geo_points", "row", 1, 0),
        ("order_delivered_carrier_date", "2017-02-30 10:00:00"): ("shop_orders", "value", 1, 0),
        ("product_weight_g", "-"): ("products", "value", 1, 0)}
