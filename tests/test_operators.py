"""Generic operators against brute-force answers on small made rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators import (
    arg_max,
    dedupe_latest,
    exact_quantiles,
    history_before,
    rank_buckets,
    trailing_sum,
    with_position,
    with_running_totals,
)


def test_dedupe_keeps_newest_and_null_times_last(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("b", None, "x"), ("b", 2, "y"), ("c", None, "only")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    got = {r.k: r.v for r in dedupe_latest(df, ["k"], ["t"]).collect()}
    assert got == {"a": "new", "b": "y", "c": "only"}


def test_arg_max_ties_to_second_key(spark):
    df = spark.createDataFrame([("o", 10, 1, "s1"), ("o", 10, 2, "s2"), ("o", 5, 3, "s3"), ("p", None, 1, "s4")],
                               "o string, price int, item int, seller string")
    got = {r.o: r.seller for r in arg_max(df, ["o"], ["seller"], ["price", "item"]).collect()}
    assert got == {"o": "s2", "p": None}


def test_positions_and_running_totals_match_a_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20), float(rnd.randint(1, 9))) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, g int, v double").repartition(7)
    pos = with_position(df, ["g", "id"], "p", num_ranges=5).collect()
    expect = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.id: r.p for r in pos} == expect
    run = with_running_totals(df, [("g", "desc"), "id"], {"cum": "v", "rank": F.lit(1)}, 4).collect()
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum, want = 0.0, {}
    for i, r in enumerate(ordered):
        cum += r[2]
        want[r[0]] = (cum, i + 1)
    assert {r.id: (r.cum, r.rank) for r in run} == want


def test_rank_buckets_split_seven_values(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(7)] + [(99, None)], "id int, v double")
    got = [r.bucket for r in rank_buckets(df, "v", ["id"]).orderBy("v").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


def test_exact_quantiles_interpolate(spark):
    import numpy as np

    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double")
    probs = [0.0, 0.2, 0.5, 0.8, 1.0]
    row = exact_quantiles(df, "x", probs).first()
    assert [round(row[i], 9) for i in range(5)] == [round(float(np.percentile(vals, p * 100)), 9) for p in probs]


def test_trailing_sum_window_edges(spark):
    df = spark.createDataFrame([("s", "2018-01-01", 1), ("s", "2018-01-02", 10), ("s", "2018-01-31", 100),
                                ("s", "2018-02-01", 0)], "k string, d string, n int").withColumn("d", F.to_date("d"))
    got = {str(r.d): r.n_30d for r in trailing_sum(df, ["k"], "d", ["n"], 30).collect()}
    # day 2018-02-01 sees d-30 (01-02) and d-1 (01-31), not d-31 (01-01) or itself
    assert got["2018-02-01"] == 110 and got["2018-01-01"] is None


def test_history_is_strictly_before_and_matches_brute_force(spark):
    rnd = random.Random(3)
    events = [("s%d" % rnd.randint(0, 2), rnd.randint(0, 40), rnd.randint(0, 1)) for _ in range(200)]
    probes = [(f"p{i}", "s%d" % rnd.randint(0, 2), rnd.randint(0, 40)) for i in range(60)]
    ev = spark.createDataFrame(events, "k string, t int, hit int").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600 * 7))
    pr = spark.createDataFrame(probes, "pid string, k string, t int").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600 * 7))
    ev = ev.withColumn("one", F.lit(1))
    got = {r.pid: (r.one, r.hit) for r in history_before(pr, ev, "pid", "k", "ts", ["one", "hit"]).collect()}
    for pid, k, t in probes:
        before = [e for e in events if e[0] == k and e[1] < t]
        assert got[pid] == (len(before), sum(e[2] for e in before))


def test_positions_survive_caching_and_reuse(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.randint(0, 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, d int").repartition(5)
    cached = with_position(df, ["d", "id"], "p").cache()
    assert sorted(r.p for r in cached.collect()) == list(range(1, 401))
    assert cached.where(F.col("p") > 200).count() == 200
    cached.unpersist()


def test_hex_cells_match_a_brute_force(spark):
    import math

    from marketlake.operators import hex_cells

    rnd = random.Random(21)
    pts = [(i, rnd.uniform(-70, -35), rnd.uniform(-33, 5)) for i in range(300)]
    df = spark.createDataFrame(pts, "id int, lng double, lat double")
    got = {r.id: (r.lattice, r.i, r.j) for r in hex_cells(df, "lng", "lat", 70).collect()}
    x0, x1 = min(p[1] for p in pts), max(p[1] for p in pts)
    y0, y1 = min(p[2] for p in pts), max(p[2] for p in pts)
    for i, x, y in pts:
        u, v = 70 * (x - x0) / (x1 - x0), 40 * (y - y0) / (y1 - y0)
        ia, ja = math.floor(u + 0.5), math.floor(v + 0.5)
        da = (u - ia) ** 2 + 3 * (v - ja) ** 2
        db = (u - math.floor(u) - 0.5) ** 2 + 3 * (v - math.floor(v) - 0.5) ** 2
        want = ("A", ia, ja) if da < db else ("B", math.floor(u), math.floor(v))
        assert got[i] == want
