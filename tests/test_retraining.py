"""The retraining backtest with a few boosting rounds on the given landings."""

from __future__ import annotations

import datetime as dt
import os

from marketlake import entrypoints as E
from marketlake.plans.experiments import retraining_backtest


def test_first_month_gains_nothing(spark, data_root):
    lab = E.model_lab(spark, os.path.join(data_root, "sf0.01"))
    got = sorted(retraining_backtest(lab, rounds=3).collect())
    test = lab.test.selectExpr("trunc(date_key, 'month') m", "label").groupBy("m").agg({"label": "avg", "*": "count"}).collect()
    assert [(r.month, r.rows, r.bad_rate) for r in got] == sorted((r.m, r["count(1)"], r["avg(label)"]) for r in test)
    assert got[0].month == dt.date(2018, 5, 1) and got[0].gain == 0
    assert all(0 < r.frozen_average_precision <= 1 and 0 < r.retrained_average_precision <= 1 for r in got if r.bad_rate)
    assert any(r.gain for r in got[1:])
