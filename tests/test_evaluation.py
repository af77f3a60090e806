"""Metrics of scored tables against hand-worked values and a brute force."""

from __future__ import annotations

import random

from marketlake.plans import evaluation as ev


def scored(spark, labels, scores):
    return spark.createDataFrame([(f"o{i}", l, s) for i, (l, s) in enumerate(zip(labels, scores))],
                                 "order_id string, label int, score double")


def test_four_row_example(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    m = ev.ranking_metrics(df).first()
    assert abs(m.roc_auc - 0.75) < 1e-12 and abs(m.average_precision - 5 / 6) < 1e-12
    best = ev.best_f1_threshold(ev.pr_curve(df)).first()
    assert best.threshold == 0.35 and abs(best.f1 - 0.8) < 1e-8


def test_auc_and_ap_match_brute_force_with_ties(spark):
    rnd = random.Random(11)
    labels = [rnd.randint(0, 1) for _ in range(300)]
    scores = [rnd.randint(0, 12) / 12 for _ in range(300)]
    m = ev.ranking_metrics(scored(spark, labels, scores)).first()
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev_recall = 0.0, 0.0
    for t in sorted(set(scores), reverse=True):
        alerts = [l for l, s in zip(labels, scores) if s >= t]
        recall = sum(alerts) / len(pos)
        ap += (recall - prev_recall) * (sum(alerts) / len(alerts))
        prev_recall = recall
    assert abs(m.roc_auc - auc) < 1e-12 and abs(m.average_precision - ap) < 1e-12


def test_threshold_metrics_and_confusion(spark):
    df = scored(spark, [0, 0, 1, 1], [0.1, 0.5, 0.35, 0.8])
    row = ev.threshold_metrics(df, [0.5]).first()
    assert row.alerts == 2 and row.precision == 0.5 and row.recall == 0.5 and row.f1 == 0.5
    cells = {(r.label, r.alert): r.share for r in ev.confusion_matrix(df, [0.5]).collect()}
    assert cells == {(0, False): 0.5, (0, True): 0.5, (1, False): 0.5, (1, True): 0.5}


def test_identical_models_give_zero_bootstrap_gain(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(80):
        label, s = rnd.randint(0, 1), rnd.random()
        rows += [("base", f"o{i}", label, s), ("same", f"o{i}", label, s)]
    scores = spark.createDataFrame(rows, "model string, order_id string, label int, score double")
    r = ev.bootstrap_gain(scores, "base", ["same"], reps=20).first()
    assert (r.full_gain, r.mean_gain, r.lower, r.upper, r.robust) == (0.0, 0.0, 0.0, 0.0, False)
