"""Properties: results do not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators import dedupe_latest, with_position

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.one_of(st.none(), st.integers(0, 5)),
              st.integers(0, 3)),
    min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_dedupe_is_partitioning_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, t int, v int")
    one = sorted(tuple(r) for r in dedupe_latest(df.coalesce(1), ["k"], ["t"]).collect())
    many = sorted(tuple(r) for r in dedupe_latest(df.repartition(parts), ["k"], ["t"]).collect())
    assert one == many
    assert len(one) == len({r[0] for r in rows})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-3, 3), min_size=1, max_size=40), parts=st.integers(1, 6))
def test_positions_are_a_permutation_in_order(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(parts)
    got = {r.id: r.p for r in with_position(df, ["v", "id"], "p", num_ranges=parts).collect()}
    want = {i: n + 1 for n, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)))}
    assert got == want
