"""Calendar helpers on zone-free timestamps and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end, start) -> Column:
    """Calendar days from ``start`` to ``end``, time of day ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def weekday_monday0(c) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(c))


def weekday_sunday1(c) -> Column:
    """Weekday with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(_col(c))


def calendar_parts(c) -> dict[str, Column]:
    """Named calendar attributes of a date or timestamp column."""
    col = _col(c)
    return {
        "year": F.year(col),
        "quarter": F.quarter(col),
        "month": F.month(col),
        "year_month": F.date_format(col, "yyyy-MM"),
        "month_name": F.date_format(col, "MMMM"),
        "day_of_week": F.dayofweek(col),
        "day_name": F.date_format(col, "EEEE"),
        "is_weekend": F.dayofweek(col).isin(1, 7),
    }


def date_series(spark: SparkSession, start: str, end: str, name: str = "date_key") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (bounded by the calendar)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name)
    )
