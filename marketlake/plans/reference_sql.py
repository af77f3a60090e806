"""Independent DuckDB statements of what the reports return, used by the tests.

Each ``<report>.sql`` file beside this module states one report over the
landing tables (registered as views under their names) and over the
reports it names; ``statement`` inlines those upstream reports as CTEs so
every statement is self-contained.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)

# Upstream reports each statement reads.
DEPENDS = {
    "clean_orders": [], "clean_buyers": [], "clean_merchants": [], "clean_order_lines": [],
    "clean_payments": [], "clean_reviews": [], "clean_products": [], "geo_centroids": [],
    "dim_customer": ["clean_buyers", "clean_orders", "geo_centroids"],
    "dim_seller": ["clean_merchants", "geo_centroids"],
    "dim_product": ["clean_products"],
    "fact_sales": ["clean_order_lines", "clean_orders", "clean_buyers"],
    "fact_orders": ["clean_orders", "clean_buyers", "clean_order_lines", "clean_payments", "clean_reviews"],
    "order_versions": [],
    "sales_cube": ["fact_sales", "dim_customer", "dim_product", "fact_orders"],
    "customer_cohorts": ["fact_orders"],
    "complaint_terms": ["clean_reviews", "fact_orders"],
    "feature_drift": ["base_features"],
    "gate_findings": ["clean_order_lines", "clean_orders", "clean_products", "clean_merchants", "fact_orders", "fact_sales"],
    "seller_settlement": ["clean_order_lines", "clean_orders"],
    "fact_payments": ["clean_payments", "clean_orders", "clean_buyers"],
    "kpi_monthly": ["fact_orders"],
    "kpi_headline": ["fact_orders"],
    "kpi_sellers": ["fact_sales", "fact_orders", "dim_seller"],
    "payment_mix": ["fact_payments"],
    "delivery_by_state": ["fact_orders", "dim_customer"],
    "review_by_delay": ["fact_orders"],
    "control_totals": ["fact_sales", "fact_orders", "fact_payments"],
    "payment_gap": ["fact_orders"],
    "overpayment_installments": ["fact_orders"],
    "payment_bridge": ["fact_orders", "fact_payments"],
    "itemless_by_status": ["fact_orders"],
    "daily_orders": ["fact_orders"],
    "peak_day": ["daily_orders"],
    "weekday_hour_grid": ["clean_orders"],
    "purchase_slot_summary": ["weekday_hour_grid"],
    "score_distribution_by_delay": ["fact_orders"],
    "bad_review_contrast": ["fact_orders"],
    "seller_pareto": ["kpi_sellers"],
    "pareto_landmarks": ["seller_pareto"],
    "category_quality": ["fact_sales", "dim_product", "fact_orders"],
    "main_item": ["clean_order_lines", "dim_product"],
    "base_features": ["fact_orders", "clean_orders", "clean_buyers", "geo_centroids", "fact_sales", "dim_product",
                      "dim_seller"],
    "order_timeline": ["clean_orders"],
    "training_priors": ["clean_reviews", "order_timeline"],
    "seller_history": ["base_features", "main_item", "order_timeline", "clean_order_lines", "clean_reviews",
                       "training_priors"],
    "seller_tenure": ["clean_order_lines", "order_timeline", "base_features", "main_item"],
    "seller_shipped_late": ["clean_order_lines", "order_timeline"],
    "regional_late_rate": ["order_timeline", "clean_buyers", "base_features", "training_priors"],
    "purchase_calendar": ["base_features", "clean_orders"],
    "product_attributes": ["base_features", "main_item", "dim_product"],
    "temporal_split": ["base_features"],
    "validation_tail": ["base_features"],
    "expanding_folds": ["base_features"],
    "balanced_weights": ["base_features"],
    "roc_auc": ["base_features"],
    "average_precision": ["base_features"],
    "pr_curve": ["validation_tail", "base_features"],
    "best_f1_threshold": ["pr_curve"],
    "dim_date": [],
    "check_star_keys": ["dim_customer", "dim_seller", "dim_product", "dim_date", "fact_sales", "fact_orders"],
    "extended_features": ["base_features", "seller_history", "seller_tenure", "seller_shipped_late",
                          "regional_late_rate", "purchase_calendar", "product_attributes"],
    "check_feature_grain": ["base_features", "extended_features"],
    "check_no_leakage": ["extended_features", "clean_order_lines", "clean_reviews", "clean_orders"],
    "label_rate_by_feature": ["extended_features"],
    "label_rate_by_distance": ["base_features"],
    "profile_features": ["extended_features"],
    "threshold_metrics": ["base_features", "best_f1_threshold"],
    "confusion_matrix": ["base_features", "best_f1_threshold"],
}

# Reports tested against hand-worked rows; the statements of others read them as tables.
AS_TABLES = ("clean_buyers", "clean_merchants", "dim_date", "fact_orders", "kpi_monthly", "kpi_sellers",
             "overpayment_installments")


def _text(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        lines = [ln for ln in fh.read().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS[name]:
        if dep not in seen and dep not in AS_TABLES:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def tables_read(name: str) -> list[str]:
    """Reports that the statement of ``name`` reads as tables, beside the landing tables."""
    return sorted({dep for part in _order(name, []) for dep in DEPENDS[part] if dep in AS_TABLES})


def statement(name: str) -> str:
    """One self-contained statement for ``name`` with its upstream reports as CTEs."""
    chain = _order(name, [])
    ctes = [f"{n} AS (\n{_text(n)}\n)" for n in chain[:-1]]
    body = _text(name)
    if not ctes:
        return body
    if body.upper().startswith("WITH "):
        # merge the statement's own CTEs after the upstream ones
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def statements() -> dict[str, str]:
    """The statements that need nothing but the landing tables."""
    return {name: statement(name) for name in DEPENDS if name not in AS_TABLES and not tables_read(name)}
