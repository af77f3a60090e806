"""Generic DataFrame operators that know no business column names."""

from marketlake.operators.dedupe import arg_max, dedupe_latest, group_mode
from marketlake.operators.hexbin import hex_cells
from marketlake.operators.history import history_before
from marketlake.operators.ranking import (
    exact_quantiles,
    rank_buckets,
    with_position,
    with_running_total,
    with_running_totals,
)
from marketlake.operators.relational import (
    correlation,
    crosstab,
    lookup_with_fallback,
    orphans,
    row_count,
)
from marketlake.operators.sampling import hash_order, sample_n
from marketlake.operators.windows import centered_mean, densify_days, partition_stats, trailing_sum

__all__ = [
    "arg_max",
    "centered_mean",
    "correlation",
    "crosstab",
    "dedupe_latest",
    "densify_days",
    "exact_quantiles",
    "group_mode",
    "hash_order",
    "hex_cells",
    "history_before",
    "lookup_with_fallback",
    "orphans",
    "partition_stats",
    "rank_buckets",
    "row_count",
    "sample_n",
    "trailing_sum",
    "with_position",
    "with_running_total",
    "with_running_totals",
]
