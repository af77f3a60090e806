"""Point-in-time aggregates: what an entity had done strictly before a moment.

The naive form joins every probe to all earlier events of its entity, which
is quadratic per entity. Here probes and events are unioned and a running
sum is taken in time order, probes sorting before events on a tie, so each
probe sees exactly the events strictly before it.

To keep one busy entity from landing in a single task, the running sums are
taken per (entity, day) and the totals of all earlier days of that entity
are added from a small per-day aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_before(
    probes: DataFrame,
    events: DataFrame,
    probe_id: str,
    key: str,
    ts: str,
    measures: Sequence[str],
) -> DataFrame:
    """Per probe, sums of event ``measures`` with the same ``key`` and time < probe time.

    ``probes`` has (probe_id, key, ts); ``events`` has (key, ts, *measures) with
    numeric measures. Probes with a NULL key or time get zero counts; events
    with a NULL time are ignored. Returns (probe_id, *measures) as longs.
    """
    measures = list(measures)
    ev = events.where(F.col(ts).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(ts).alias("__ts"),
        F.lit(None).cast(probes.schema[probe_id].dataType).alias("__pid"),
        F.lit(1).alias("__kind"),
        *[F.col(m).cast("long").alias(m) for m in measures],
    )
    pr = probes.select(
        F.col(key).alias("__key"), F.col(ts).alias("__ts"), F.col(probe_id).alias("__pid"),
        F.lit(0).alias("__kind"),
        *[F.lit(0).cast("long").alias(m) for m in measures],
    )
    both = ev.unionByName(pr).withColumn("__day", F.to_date("__ts"))
    # Within (key, day): running sums with probes first on equal times.
    within = (Window.partitionBy("__key", "__day")
              .orderBy("__ts", "__kind", "__pid")
              .rowsBetween(Window.unboundedPreceding, 0))
    local = both.withColumns({f"__r_{m}": F.sum(m).over(within) for m in measures})
    probe_rows = local.where(F.col("__kind") == 0)
    # Totals of all earlier days of the same key. The per-(key, day) table,
    # probe days included, is bounded by the calendar for each key.
    days = both.groupBy("__key", "__day").agg(*[F.sum(m).alias(f"__d_{m}") for m in measures])
    before = Window.partitionBy("__key").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    prior_days = days.select("__key", "__day", *[F.sum(f"__d_{m}").over(before).alias(f"__p_{m}")
                                                 for m in measures])
    joined = probe_rows.join(prior_days, ["__key", "__day"], "left")
    return joined.select(
        F.col("__pid").alias(probe_id),
        *[(F.col(f"__r_{m}") + F.coalesce(F.col(f"__p_{m}"), F.lit(0))).alias(m) for m in measures],
    )
