"""Column-level functions: all native Spark expressions, no Python UDFs."""

from marketlake.functions.casting import parse_timestamp, safe_decimal, safe_double, safe_int
from marketlake.functions.numeric import (
    cut,
    delay_band,
    haversine_km,
    safe_ratio,
    smoothed_rate,
)
from marketlake.functions.temporal import (
    calendar_parts,
    date_series,
    days_between,
    weekday_monday0,
    weekday_sunday1,
)
from marketlake.functions.text import (
    clean_text,
    code_label,
    normalize_city,
    normalize_code,
    pad_key,
    register_sql_functions,
)

__all__ = [
    "calendar_parts",
    "clean_text",
    "code_label",
    "cut",
    "date_series",
    "days_between",
    "delay_band",
    "haversine_km",
    "normalize_city",
    "normalize_code",
    "pad_key",
    "parse_timestamp",
    "register_sql_functions",
    "safe_decimal",
    "safe_double",
    "safe_int",
    "safe_ratio",
    "smoothed_rate",
    "weekday_monday0",
    "weekday_sunday1",
]
