"""Plan checks: reports run as native Spark plans (no Python UDFs, no Cartesian products)."""

from __future__ import annotations

import pytest

from marketlake import entrypoints as E

REPORTS = ["fact_orders", "kpi_sellers", "payment_bridge", "seller_pareto", "seller_history", "regional_late_rate",
           "delivery_hexbin_map", "label_rate_by_feature", "extended_features", "roc_auc"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_step(spark, sf001, name):
    df = getattr(E, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
