"""Keep-one-row-per-key operators: latest version, arg-max and mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Newest row per key: largest ``order_by`` values, NULLs losing.

    Written as a grouped ``max`` over a struct whose leading fields are the
    ordering columns, so Spark aggregates partially on the map side before
    the shuffle: a hot key is reduced to one row per task instead of being
    sorted in a single window partition. Ties fall to ``tiebreak`` and then
    to the remaining columns in order, so the pick is deterministic.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    tiebreak = list(tiebreak or [])
    ordering = [F.col(c).alias(f"__o{i}") for i, c in enumerate(list(order_by) + tiebreak)]
    packed = F.struct(*ordering, *[F.col(c) for c in payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def arg_max(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Columns ``values`` from the row with the largest ``by`` tuple per key.

    All values come from the same row. Rows whose first ``by`` column is NULL
    never win; a group where all are NULL gets NULL values.
    """
    first = F.col(by[0])
    packed = F.struct(*[F.col(c).alias(f"__b{i}") for i, c in enumerate(by)],
                      *[F.col(c) for c in values])
    best = df.groupBy(*keys).agg(F.max(F.when(first.isNotNull(), packed)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in values])


def group_mode(c: str | Column) -> Column:
    """Most frequent non-NULL value of a group; the smallest value wins a tie."""
    col = F.col(c) if isinstance(c, str) else c
    return F.mode(col, deterministic=True)
