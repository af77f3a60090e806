"""Global positions are exact, and spread over ranges, however many rows tie on the leading column."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators.ranking import _spec, _with_range, rank_buckets, with_position, with_running_total


def test_one_single_value_is_spread(spark):
    rows = spark.range(5000).select(F.lit(1.5).alias("v"), F.sha1(F.col("id").cast("string")).alias("id"))
    order = ["v", "id"]
    sizes = [r["count"] for r in _with_range(rows, _spec(order), 10).groupBy("__rng").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1000
    got = with_position(rows, order, num_ranges=10).collect()
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == sorted(r.id for r in got)
    groups = [r["count"] for r in rank_buckets(rows, "v", ["id"], q=5).groupBy("bucket").count().collect()]
    assert sum(groups) == 5000 and len(groups) == 5 and max(groups) - min(groups) <= 1250


def test_mixed_directions_and_missing_values(spark):
    random.seed(2)
    rows = [(random.choice([None, 1.0, 2.0, float("nan")]), random.choice([None, "x", "y", "é"]), i) for i in range(900)]
    table = spark.createDataFrame(rows, "a double, b string, id long").repartition(4)
    for order in (["a", ("b", "desc"), "id"], [("a", "desc"), "b", ("id", "desc")], [("b", "desc"), ("a", "desc"), "id"]):
        columns = [(F.col(c[0]).desc() if isinstance(c, tuple) else F.col(c).asc()) for c in order]
        want = [r.id for r in table.coalesce(1).orderBy(*columns).collect()]
        got = with_running_total(table, order, F.lit(1), "n", num_ranges=30).collect()
        assert [r.id for r in sorted(got, key=lambda r: r.n)] == want
        assert sorted(r.n for r in got) == list(range(1, 901))


def test_no_rows(spark):
    assert with_position(spark.range(0), ["id"], num_ranges=5).count() == 0
