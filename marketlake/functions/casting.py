"""Safe casts: text to numbers and zone-free timestamps, NULL on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
# Business times arrive as text in exactly this layout.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c) -> Column:
    """Integer value of text; '3.0', '-' and '' give NULL."""
    return _col(c).try_cast("int")


def safe_decimal(c, dtype: str = MONEY) -> Column:
    """Decimal value of text; '12,90' and 'abc' give NULL."""
    return _col(c).try_cast(dtype)


def safe_double(c) -> Column:
    """Double value of text; '-2o.51' and 'NULL' give NULL."""
    return _col(c).try_cast("double")


def parse_timestamp(c, strict: bool = False) -> Column:
    """Zone-free timestamp from 'yyyy-MM-dd HH:mm:ss' text.

    Junk such as 'N/A', '0000-00-00 00:00:00' or an impossible date gives
    NULL; ``strict`` raises on it instead (ANSI cast).
    """
    col = _col(c)
    if strict:
        return col.cast("timestamp_ntz")
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))
