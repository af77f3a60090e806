"""Feature drift and complaint terms on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from marketlake.plans.complaints import complaint_terms
from marketlake.plans.drift import feature_drift, training_edges
from marketlake.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def base(spark, rows):
    """Feature rows (date, number, category), the same in every column."""
    schema = "date_key date, " + ", ".join([*[f"{c} double" for c in NUMERIC_FEATURES], *[f"{c} string" for c in CATEGORICAL_FEATURES]])
    return spark.createDataFrame([(d, *[v] * len(NUMERIC_FEATURES), *[c] * len(CATEGORICAL_FEATURES)) for d, v, c in rows], schema)


def test_edges_are_the_smallest_values_that_reach_a_tenth(spark):
    values = spark.createDataFrame([("f", float(v)) for v in [*range(1, 11), *[10] * 10]] + [("g", 7.0), ("g", None)],
                                   "feature string, value double")
    got = {r.feature: r.edges for r in training_edges(values).collect()}
    assert got == {"f": [2.0, 4.0, 6.0, 8.0, 10.0], "g": [7.0]}


def test_equal_distributions_do_not_drift(spark):
    early, may, june = dt.date(2018, 4, 30), dt.date(2018, 5, 1), dt.date(2018, 6, 30)
    shape = [(1.0, "a"), (2.0, "a"), (3.0, "b"), (None, None)]
    rows = [(early, *s) for s in shape] + [(may, *s) for s in shape * 3] + [(june, 1.0, "a"), (june, 9.0, "new")]
    got = {(r.feature, r.month): (r.rows, r.psi) for r in feature_drift(base(spark, rows)).collect()}
    assert len(got) == 2 * (len(NUMERIC_FEATURES) + len(CATEGORICAL_FEATURES))
    assert all(got[f, may][0] == 12 and abs(got[f, may][1]) < 1e-12 for f, _ in got)

    def term(p, q):
        return (q - p) * math.log(q / p)

    # June: a stays at a half; b and none vanish from a quarter each; new comes from nowhere
    assert math.isclose(got["main_category", dt.date(2018, 6, 1)][1], 2 * term(0.25, 0.0001) + term(0.0001, 0.5), rel_tol=1e-9)


def test_terms_fold_case_and_accents_and_count_once(spark):
    reviews = spark.createDataFrame([("a", 1, "Não NÃO chegou!"), ("b", 2, "chegou 1x, nao 2"), ("c", 2, None), ("d", 3, "chegou"), ("e", 1, "?!"),
                                     ("f", 1, "chegou")], "order_id string, review_score int, comment_message string")
    orders = spark.createDataFrame([("a", 2), ("b", 1), ("c", 1), ("d", 5), ("e", 3), ("f", None)], "order_id string, items_qty long")
    got = {r.term: tuple(r)[1:] for r in complaint_terms(reviews, orders).collect()}
    assert got == {"nao": (1, 1, 0.5, 1.0, -0.5), "chegou": (1, 1, 0.5, 1.0, -0.5), "1x": (0, 1, 0.0, 1.0, -1.0), "2": (0, 1, 0.0, 1.0, -1.0)}
    single = {r.term: (r.multi_share, r.share_gap) for r in complaint_terms(reviews.where("order_id = 'b'"), orders).collect()}
    assert single["nao"] == (None, None)
