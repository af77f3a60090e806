"""The random search of boosted-trees settings on a small made-up feature table."""

from __future__ import annotations

from functools import partial

from marketlake import entrypoints as E
from marketlake.plans import experiments
from marketlake.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from marketlake.sources.warehouse import Warehouse


def test_search_refits_and_stores_the_chosen_candidate(spark, tmp_path, monkeypatch):
    numbers = [f"double(hash(id, {i}) % 50) {c}" for i, c in enumerate(NUMERIC_FEATURES)]
    kinds = [f"string(abs(hash(id, '{c}')) % 3) {c}" for c in CATEGORICAL_FEATURES]
    rows = spark.range(900).selectExpr("string(id) order_id", "date_add(date'2017-01-01', int(id % 600)) date_key", *numbers, *kinds)
    rows = rows.selectExpr("*", "int(delivery_delay_days > 10) label")
    lab = experiments.ModelLab(rows, Warehouse(spark, str(tmp_path)))
    monkeypatch.setattr(E, "model_lab", lambda *_: lab)
    monkeypatch.setattr(experiments, "random_search", partial(experiments.random_search, n_candidates=2))
    table = E.random_search(spark, "unused").collect()
    [chosen] = [r for r in table if r.chosen]
    assert len(table) == 2 and chosen.cv_average_precision == max(r.cv_average_precision for r in table)
    stored = lab.stored_model("gradient_boosting_tuned", lambda: None)
    assert stored.params["rounds"] == chosen.rounds and stored.params["l2"] == chosen.l2
    assert lab.test_scores(stored).count() == lab.test.count()
