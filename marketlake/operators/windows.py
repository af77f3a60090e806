"""Window operators over keys and calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def partition_stats(df: DataFrame, keys: Sequence[str], aggs: dict) -> DataFrame:
    """Whole-partition aggregates repeated on every row of the key."""
    w = Window.partitionBy(*keys)
    return df.withColumns({name: agg.over(w) for name, agg in aggs.items()})


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    measures: Sequence[str],
    days: int = 30,
) -> DataFrame:
    """Sum of each measure over the ``days`` calendar days before the row's day.

    The row's own day is excluded; an empty frame gives NULL. Apply to a
    table aggregated per key and day so every window partition is bounded by
    the calendar, whatever the row volume behind it.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day)))
         .rangeBetween(-days, -1))
    return df.withColumns({f"{m}_{days}d": F.sum(m).over(w) for m in measures})


def centered_mean(df: DataFrame, day: str, value: str, width: int = 7, name: str | None = None) -> DataFrame:
    """Centred moving mean over ``width`` rows; NULL where the frame is incomplete.

    Meant for a daily series (bounded by the calendar), so a single ordered
    window partition is fine.
    """
    half = width // 2
    w = Window.orderBy(day).rowsBetween(-half, half)
    name = name or f"avg_{width}d"
    return df.withColumn(
        name,
        F.when(F.count(value).over(w) == width, F.avg(value).over(w)),
    )


def densify_days(df: DataFrame, day: str, fill: dict) -> DataFrame:
    """Add the missing days between the first and last observed day.

    The span comes from a one-row aggregate; the generated calendar is
    bounded by it and joined back, so the fill values appear on new days.
    """
    span = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias(day))
    joined = days.join(df, on=day, how="left")
    return joined.fillna(fill)
