"""Boosted trees against plain Python on small tables, alone and fitted together."""

from __future__ import annotations

import math
import random

from marketlake.plans import boosting, models
from marketlake.plans.boosting import TreeSettings, fit_boosted_trees


def made_up_rows(spark, n=3000):
    random.seed(3)
    rows = [(float(random.randrange(40)), random.random(), random.randrange(4)) for _ in range(n)]
    rows = [(float((a > 25) ^ (c == 2)), 1.0 + (i % 2), a, b, c) for i, (a, b, c) in enumerate(rows)]
    return rows, spark.createDataFrame(rows, "label double, weight double, a double, b double, c int").repartition(3)


def test_first_tree_equals_the_best_splits(spark):
    rows, table = made_up_rows(spark)
    settings = TreeSettings(1, 0.5, 20, 1, ("a", "c"))
    [model] = fit_boosted_trees(table, ["a", "b"], {"c": 3}, [settings])

    def leaf(part):  # all chances are one half before the first tree
        return sum(r[1] * (r[0] - 0.5) for r in part), sum(r[1] / 4 for r in part)

    sides = [lambda r, t=t: r[2] <= t for t in range(39)] + [lambda r, t=t: r[4] == t for t in range(4)]
    parts = [([r for r in rows if side(r)], [r for r in rows if not side(r)]) for side in sides]
    left, right = max(parts, key=lambda p: sum(g * g / h for g, h in map(leaf, p)))
    for part in (left, right):
        g, h = leaf(part)
        expected = 1 / (1 + math.exp(-0.5 * g / h))
        got = model.probability([[r[2] for r in part], [r[3] for r in part], [r[4] for r in part]])
        assert all(abs(p - expected) < 1e-9 for p in got)


def test_models_fitted_together_share_jobs_and_equal_those_fitted_alone(spark):
    rows, table = made_up_rows(spark)
    every = [TreeSettings(12, 0.3, 20, 3, ("a", "b", "c")), TreeSettings(7, 0.2, 50, 2, ("b", "c"), l2=1.0),
             TreeSettings(12, 0.3, 20, 3, ("a", "c"))]
    values = [[r[i] for r in rows] for i in (2, 3, 4)]
    jobs = []

    def fit(settings):
        spark.sparkContext.setJobGroup(f"boosting-{len(jobs)}", "")
        found = fit_boosted_trees(table, ["a", "b"], {"c": 3}, settings)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boosting-{len(jobs)}")))
        return [m.probability(values) for m in found]

    together, alone = fit(every), [fit([s])[0] for s in every]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(abs(p - q).max() < 1e-4 for p, q in zip(together, alone))
    assert jobs[0] <= max(jobs[1:]) + 1
    assert sum((p >= 0.5) == r[0] for p, r in zip(together[0], rows)) > 0.99 * len(rows)


def test_few_rows_need_no_job_per_level_and_give_the_trees_of_many_tasks(spark, monkeypatch):
    rows, table = made_up_rows(spark)
    settings = [TreeSettings(60, 0.1, 20, 3, ("a", "b", "c")), TreeSettings(8, 0.3, 20, 2, ("c", "a"))]
    values = [[r[i] for r in rows] for i in (2, 3, 4)]
    spark.sparkContext.setJobGroup("few-rows", "")
    whole = [m.probability(values) for m in fit_boosted_trees(table, ["a", "b"], {"c": 3}, settings)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-rows")) <= 8  # 60 trees of 3 levels
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    shared = [m.probability(values) for m in fit_boosted_trees(table, ["a", "b"], {"c": 3}, settings)]
    assert all(abs(p - q).max() < 1e-4 for p, q in zip(whole, shared))


def test_more_rows_than_a_small_shop_has_need_no_job_per_level(spark):
    table = spark.range(60_000).selectExpr("double(id % 3 = 0) label", "1.0D weight", "double(id % 50) a")
    spark.sparkContext.setJobGroup("many-rows", "")
    [model] = fit_boosted_trees(table, ["a"], {}, [TreeSettings(10, 0.1, 20, 3, ("a",))])
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-rows")) <= 8  # 10 trees of 3 levels
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.trees.leaf.any()


def test_stored_model_scores_alike(spark, tmp_path):
    rows = spark.range(400).selectExpr("string(id) order_id", "int(id % 3 = 0) label", "if(id % 7 = 0, null, id % 3) x",
                                       "if(id % 5 = 0, null, string(id % 4)) kind")
    [model] = models.fit_boosted_models(rows, [{"name": "few", "numeric": ("x",), "rounds": 6}], categorical=("kind",))
    models.save_model(model, str(tmp_path / "model"))
    first = sorted(model.score(rows).collect())
    assert first == sorted(models.load_model(str(tmp_path / "model")).score(rows).collect())
    assert len(first) == 400 and all(0 < r.score < 1 for r in first)
