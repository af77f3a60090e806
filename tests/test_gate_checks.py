"""Each of the gate's eleven checks passes on sound tables and fails on its own fault. Tables are made up."""

from __future__ import annotations

from decimal import Decimal
from types import SimpleNamespace

import pytest

from marketlake.plans.quality import check_results, gate_findings, marketplace_checks

M = Decimal
SCHEMAS = {
    "clean_orders": "order_id string",
    "clean_reviews": "order_id string, review_score int",
    "clean_order_lines": "order_id string, order_item_id int, product_id string, seller_id string, price decimal(12,2)",
    "clean_products": "product_id string",
    "clean_merchants": "seller_id string",
    "clean_buyers": "customer_id string, zip_prefix string",
    "geo_centroids": "zip_prefix string",
    "fact_sales": "order_id string, total_value decimal(13,2)",
    "fact_orders": "order_id string, items_qty long, order_value decimal(23,2), paid_value decimal(22,2)",
    "fact_payments": "order_id string, payment_value decimal(12,2)",
}
SOUND = {
    "clean_orders": [("a",), ("b",)],
    "clean_reviews": [("a", 5), ("b", 1)],
    "clean_order_lines": [("a", 1, "p", "s", M("10.00")), ("b", 1, "p", "s", M("5.00"))],
    "clean_products": [("p",)],
    "clean_merchants": [("s",)],
    "clean_buyers": [("c", "01037")],
    "geo_centroids": [("01037",)],
    "fact_sales": [("a", M("12.00")), ("b", M("6.00"))],
    "fact_orders": [("a", 1, M("12.00"), M("12.00")), ("b", 1, M("6.00"), None)],
    "fact_payments": [("a", M("12.00"))],
}
# The one table that each fault changes.
FAULTS = {
    "orders_not_empty": ("clean_orders", []),
    "orders_unique": ("clean_orders", [("a",), ("a",), ("b",)]),
    "reviews_one_per_order": ("clean_reviews", [("a", 5), ("a", 4)]),
    "lines_without_order": ("clean_orders", [("a",)]),
    "lines_without_product": ("clean_order_lines", [("a", 1, None, "s", M("10.00"))]),
    "lines_without_seller": ("clean_merchants", [("other",)]),
    "scores_out_of_range": ("clean_reviews", [("a", 6)]),
    "negative_prices": ("clean_order_lines", [("a", 1, "p", "s", M("-0.01"))]),
    "pct_buyers_with_position": ("clean_buyers", [("c", "01037")] * 98 + [("d", "99999")] * 2),
    "gmv_difference": ("fact_sales", [("a", M("12.00")), ("b", M("5.99"))]),
    "bridge_residual": ("fact_orders", [("a", 1, None, M("12.00")), ("b", 1, M("18.00"), None)]),
}


def model(spark, **changed):
    return SimpleNamespace(**{n: spark.createDataFrame((SOUND | changed)[n], s) for n, s in SCHEMAS.items()})


def test_sound_tables_pass(spark):
    results = check_results(marketplace_checks(model(spark))).collect()
    assert {r.check_name for r in results} == set(FAULTS) and all(r.passed for r in results)
    assert gate_findings(model(spark)).count() == 0


@pytest.mark.parametrize("name", FAULTS)
def test_a_fault_fails_its_check(spark, name):
    table, rows = FAULTS[name]
    failed = {r.check_name for r in check_results(marketplace_checks(model(spark, **{table: rows}))).collect() if not r.passed}
    # without orders every line lacks its order as well
    assert failed == {name} | ({"lines_without_order"} if name == "orders_not_empty" else set())


def test_findings_add_up_to_the_gate(spark):
    faulty = model(spark, clean_order_lines=[("x", 1, "p", "s", M("1.00")), ("a", 2, None, "t", M("2.00")), ("a", 1, "p", "s", M("3.00"))],
                   fact_sales=[("a", M("12.00")), ("a", None)], fact_orders=[("a", 2, M("17.00"), M("17.00")), ("b", 1, None, M("4.00")),
                                                                            ("c", None, None, M("9.00"))],
                   fact_payments=[("a", M("17.00")), ("b", M("4.00")), ("c", M("9.00"))])
    found = [tuple(r) for r in gate_findings(faulty).collect()]
    assert sorted(found, key=str) == sorted([
        ("lines_without_order", "x", 1, M("1.00")), ("lines_without_product", "a", 2, M("2.00")), ("lines_without_seller", "a", 2, M("2.00")),
        ("gmv_difference", "a", None, M("5.00")), ("bridge_residual", "b", None, M("-4.00"))], key=str)
    gate = {r.check_name: r.value for r in check_results(marketplace_checks(faulty)).collect()}
    for name in ("lines_without_order", "lines_without_product", "lines_without_seller"):
        assert gate[name] == sum(f[0] == name for f in found)
    for name in ("gmv_difference", "bridge_residual"):
        assert gate[name] == float(abs(sum(f[3] for f in found if f[0] == name)))
