"""Reports on a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlake.operators.hexbin import hex_cells
from marketlake.operators.ranking import with_position
from marketlake.plans import cleaning, kpis, star

ORDERS = ("order_id string, customer_unique_id string, date_key date, order_status string, items_qty long, "
          "order_value decimal(12,2), paid_value decimal(12,2), max_installments int, is_late boolean, "
          "review_score int, delivery_delay_days int")


def orders(spark):
    day = dt.date
    return spark.createDataFrame([
        ("a", "p1", day(2018, 1, 3), "delivered", 1, Decimal("10.00"), Decimal("10.00"), 1, True, 2, 3),
        ("b", "p1", day(2018, 1, 31), "delivered", 2, Decimal("30.00"), Decimal("31.00"), 6, False, 5, -4),
        ("c", "p2", day(2018, 2, 1), "shipped", 1, Decimal("5.00"), None, None, None, None, None),
        ("d", "p3", day(2018, 2, 2), "canceled", None, None, Decimal("7.00"), 1, None, 1, None),
    ], ORDERS)


def test_kpi_monthly(spark):
    rows = {r.month: r for r in kpis.kpi_monthly(orders(spark)).collect()}
    january, february = rows[dt.date(2018, 1, 1)], rows[dt.date(2018, 2, 1)]
    assert (january.orders, january.customers, float(january.gmv), float(january.aov)) == (2, 1, 40.0, 20.0)
    assert (float(january.pct_late), float(january.avg_review)) == (50.0, 3.5)
    assert (february.orders, february.customers, february.pct_late, february.avg_review) == (1, 1, None, None)


def test_kpi_sellers_weighs_lines(spark):
    sales = spark.createDataFrame([("a", "s", 10.0), ("b", "s", 12.0), ("b", "s", 18.0), ("c", "t", 5.0)],
                                  "order_id string, seller_id string, total_value double")
    sellers = spark.createDataFrame([("s", "SP"), ("t", "RJ")], "seller_id string, state string")
    got = {r.seller_id: tuple(r)[1:] for r in kpis.kpi_sellers(sales, orders(spark), sellers).collect()}
    assert got == {"s": ("SP", 2, 40.0, -1.7, 4.0), "t": ("RJ", 1, 5.0, None, None)}


def test_newest_address_wins(spark):
    old, new = dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2)
    buyers = spark.createDataFrame(
        [("c1", "p", "1037", " São Paulo ", "sp", old), ("c1", "p", "02000", "Santos", " SP", new),
         (None, "q", "1", "x", "y", new)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, landed_at timestamp")
    assert [tuple(r) for r in cleaning.clean_buyers(buyers).collect()] == [("c1", "p", "02000", "santos", "SP")]
    sellers = buyers.selectExpr("customer_id seller_id", "customer_zip_code_prefix seller_zip_code_prefix",
                                "customer_city seller_city", "customer_state seller_state", "landed_at")
    first = cleaning.clean_merchants(sellers.where(sellers.landed_at == old)).collect()
    assert [tuple(r) for r in first] == [("c1", "01037", "sao paulo", "SP")]


def test_fact_orders(spark):
    day = dt.datetime(2018, 3, 1, 23, 0)
    known = spark.createDataFrame(
        [("a", "c1", "delivered", day, dt.datetime(2018, 3, 3, 1, 0), 1), ("b", "c2", "created", day, None, None),
         ("x", "nobody", "created", day, None, None)],
        "order_id string, customer_id string, order_status string, purchase_ts timestamp, delivered_ts timestamp, "
        "delivery_delay_days int")
    buyers = spark.createDataFrame([("c1", "p1"), ("c2", "p2")], "customer_id string, customer_unique_id string")
    lines = spark.createDataFrame([("a", "s", Decimal("10.00"), Decimal("1.50")), ("a", "s", Decimal("5.00"), None)],
                                  "order_id string, seller_id string, price decimal(12,2), freight_value decimal(12,2)")
    payments = spark.createDataFrame(
        [("a", 1, "voucher", Decimal("8.00"), 1), ("a", 2, "credit_card", Decimal("8.00"), 3)],
        "order_id string, payment_sequential int, payment_type string, payment_value decimal(12,2), installments int")
    reviews = spark.createDataFrame([("a", 2)], "order_id string, review_score int")
    got = {r[0]: tuple(r)[1:] for r in star.fact_orders(known, buyers, lines, payments, reviews).collect()}
    date, money = dt.date(2018, 3, 1), Decimal
    assert got == {
        "a": ("p1", date, "delivered", 2, 1, money("15.00"), money("1.50"), money("16.50"), money("16.00"),
              "credit_card", 3, 2, 2, 1, True, 2, True),
        "b": ("p2", date, "created", *[None] * 14)}


def test_calendar(spark):
    def bought(*days):
        return spark.createDataFrame([(dt.datetime.fromisoformat(d),) for d in days], "purchase_ts timestamp_ntz")

    assert star.dim_date(bought()).count() == 1096
    grown = star.dim_date(bought("2019-03-01 23:59:59", "2017-01-01 00:00:00", "2014-12-31 00:00:00"))
    assert grown.agg({"date_key": "min"}).first()[0] == dt.date(2014, 1, 1) and grown.count() == 1096 + 2 * 365 + 365
    days = star.dim_date(bought("2018-12-31 23:00:00"))
    assert days.count() == 1096
    day = days.where("date_key = date '2017-11-24'").first()
    assert (day.quarter, day.month_name, day.day_name, day.day_of_week, day.is_weekend) == (4, "November", "Friday", 6, False)


def test_positions_with_many_ranges(spark):
    rows = spark.range(3000).selectExpr("id", "id % 2500 as v")
    got = with_position(rows, ["v", "id"], num_ranges=2000).collect()
    expected = sorted(range(3000), key=lambda i: (i % 2500, i))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == expected


def test_hexagons_of_one_place(spark):
    points = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0)], "x double, y double")
    assert {(r.lattice, r.i, r.j) for r in hex_cells(points, "x", "y").collect()} == {("A", 0, 0)}
