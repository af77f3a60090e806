"""The order fact kept from increments equals a full rebuild, also after a stop and after late rows. Rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.plans import increments, star
from marketlake.plans import cleaning as C
from marketlake.sources.warehouse import Warehouse

AT = "landed_at timestamp_ntz"
SCHEMAS = {
    "shop_orders": "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, "
                   f"order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string, {AT}",
    "buyers": f"customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string, {AT}",
    "order_lines": f"order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string, {AT}",
    "order_payments": f"order_id string, payment_sequential string, payment_type string, payment_installments string, payment_value string, {AT}",
    "order_reviews": "review_id string, order_id string, review_score string, review_comment_title string, review_comment_message string, "
                     f"review_creation_date string, review_answer_timestamp string, {AT}",
}


def at(month, day=5):
    return dt.datetime(2018, month, day)


def order(i, customer, landed, status="shipped"):
    return (i, customer, status, "2018-01-01 10:00:00", None, None, None, "2018-01-20 00:00:00", landed)


def buyer(customer, landed, person="p"):
    return (customer, person, "1037", "x", "SP", landed)


def line(i, landed, price="10.00"):
    return (i, "1", "prod", "s", None, price, "1.00", landed)


ROWS = {
    "shop_orders": [order("a", "c1", at(1)), order("a", "c1", at(1)), order("b", "c2", at(1)), order("c", "c3", at(2)),
                    order("a", "c1", at(2), "delivered"), order("d", "c4", at(3)), order("b", "gone", at(4)), order(None, "c1", at(4))],
    "buyers": [buyer("c1", at(1)), buyer("c2", at(1)), buyer("c3", at(3)), buyer("c4", at(3)), buyer("c1", at(4), "p2")],
    "order_lines": [line("a", at(1)), line("b", at(2)), line("a", at(3), "12.00"), line("d", at(3)), line("d", at(4))],
    "order_payments": [("a", "1", "boleto", "1", "11.00", at(1))],
    "order_reviews": [("r", "a", "5", None, None, "2018-01-01 00:00:00", None, at(2))],
}
#: new, changed, removed and total orders: c has no buyer until March, b names an unknown one from April
FIGURES = [(2, 0, 0, 2), (0, 2, 0, 2), (2, 1, 0, 4), (0, 1, 1, 3)]


def tables(spark, folder, rows, before=13):
    for name, schema in SCHEMAS.items():
        landed = spark.createDataFrame([r for r in rows[name] if r[-1].month < before], schema)
        landed.coalesce(1).write.mode("append").parquet(f"{folder}/until-{before}/{name}")
    return {name: spark.read.parquet(f"{folder}/until-{before}/{name}") for name in SCHEMAS}


def rebuilt(raw):
    fact = star.fact_orders(C.clean_orders(raw["shop_orders"]), C.clean_buyers(raw["buyers"]), C.clean_order_lines(raw["order_lines"]),
                            C.clean_payments(raw["order_payments"]), C.clean_reviews(raw["order_reviews"]))
    return sorted(map(str, fact.collect()))


def figures(report):
    return [tuple(r)[2:] for r in sorted(report.collect())]


def test_each_batch_equals_a_full_rebuild(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for month in (1, 2, 3, 4):
        raw = tables(spark, f"{tmp_path}/landing", ROWS, month + 1)
        assert figures(increments.refresh_increments(wh, raw)) == FIGURES[:month]
        fact = increments.order_fact(wh, raw)
        assert sorted(map(str, fact.collect())) == rebuilt(raw)
    commits = wh.read("increments", "commits").count()
    assert figures(increments.refresh_increments(wh, raw)) == FIGURES
    assert wh.read("increments", "commits").count() == commits == 4  # finished batches are not run again


def test_a_stopped_batch_is_done_once(spark, tmp_path, monkeypatch):
    wh, raw = Warehouse(spark, str(tmp_path)), tables(spark, f"{tmp_path}/landing", ROWS)
    append, calls = wh.append, []

    def stop_at_third(*args):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return append(*args)

    monkeypatch.setattr(wh, "append", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        increments.refresh_increments(wh, raw)
    assert figures(increments.refresh_increments(Warehouse(spark, str(tmp_path)), raw)) == FIGURES
    assert sorted(map(str, increments.order_fact(wh, raw).collect())) == rebuilt(raw)


def test_rows_that_land_late_in_an_applied_month(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    increments.refresh_increments(wh, tables(spark, f"{tmp_path}/landing", ROWS, 4))
    later = ROWS | {"order_lines": [*ROWS["order_lines"], line("c", at(2, 20))]}
    raw = tables(spark, f"{tmp_path}/landing", later)
    report = figures(increments.refresh_increments(wh, raw))
    assert report == FIGURES and wh.read("increments", "commits").count() == 6  # February, March and April
    assert sorted(map(str, increments.order_fact(wh, raw).collect())) == rebuilt(raw)
