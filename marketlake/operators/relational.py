"""Relational building blocks: lookups, orphans, pivots and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_with_fallback(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    lookup_value: str,
    name: str,
    default: str,
) -> DataFrame:
    """Translate ``key`` through a fixed-size lookup on trimmed keys.

    Falls back to the untrimmed original, then to ``default``. The lookup is
    broadcast: it is a fixed reference list that does not grow with the data.
    """
    small = lookup.select(F.trim(F.col(lookup_key)).alias("__lk"), F.col(lookup_value).alias("__lv"))
    small = small.groupBy("__lk").agg(F.min("__lv").alias("__lv"))
    joined = df.join(F.broadcast(small), F.trim(df[key]) == F.col("__lk"), "left")
    return joined.withColumn(name, F.coalesce(F.col("__lv"), df[key], F.lit(default))).drop("__lk", "__lv")


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key is NULL or has no parent row (an anti join)."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.join(keys, child[child_key] == keys["__pk"], "left_anti")


def crosstab(
    df: DataFrame,
    row: str,
    col: str,
    domain: Sequence,
    normalize: bool = False,
    value_prefix: str = "",
) -> DataFrame:
    """Dense pivot of row counts over a fixed column domain, zero filled.

    With ``normalize`` each row is divided by its total (row shares).
    """
    names = [f"{value_prefix}{v}" for v in domain]
    counts = df.groupBy(row).pivot(col, list(domain)).agg(F.count(F.lit(1)))
    counts = counts.toDF(row, *names).fillna(0, subset=names)
    if not normalize:
        return counts
    total = sum((F.col(n) for n in names), F.lit(0))
    return counts.select(row, *[(F.col(n) / total).alias(n) for n in names])


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson r as sample covariance over the product of sample deviations.

    NULL with fewer than two rows or a constant column (no division error).
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_samp(xc, yc), F.stddev_samp(xc) * F.stddev_samp(yc))


def row_count(df: DataFrame, name: str, label: str = "table_name", count_name: str = "rows") -> DataFrame:
    """A one-row (name, count) table; unions of these report many tables in one action."""
    return df.agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(name).alias(label), count_name)
