"""Reproducible sampling and shuffling keyed by hashes, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_order(seed: int, *cols: str | Column) -> Column:
    """A pseudo-random but reproducible sort key for a row."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same on every run.

    Ordering by a keyed hash and taking ``n`` runs as a distributed top-n
    (each task keeps its best n), so only n rows per task are exchanged.
    """
    return df.orderBy(hash_order(seed, key), F.col(key)).limit(n)
