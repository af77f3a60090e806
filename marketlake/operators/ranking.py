"""Global order statistics without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. These
operators instead cut the ordering into ranges with fixed boundaries
(rows of a bounded sample, collected once as literals), number or sum the rows inside each range with a window
partitioned by range, and add the totals of all earlier ranges from a tiny
per-range aggregate. Because a row's range is a pure function of its
values, every re-evaluation assigns the same range; boundaries only affect
balance, so results are exact.

Orderings are lists whose items are a column name or Column (ascending) or
a ``(column, "desc")`` pair. The full ordering should be total (end with a
unique key); ties on its leading columns are then spread as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_RANGE = 40


def _spec(order) -> list[tuple[Column, bool]]:
    spec = []
    for item in order:
        if isinstance(item, tuple):
            c, direction = item
            spec.append((F.col(c) if isinstance(c, str) else c, direction == "desc"))
        else:
            spec.append((F.col(item) if isinstance(item, str) else item, False))
    return spec


def _sort(spec) -> list[Column]:
    return [c.desc() if d else c.asc() for c, d in spec]


def _precedes(bound: Column, row: Column, descending: Sequence[bool]) -> Column:
    """Whether a boundary comes before a row, both structs of sort values; NULLs sort as Spark sorts them."""
    before = F.lit(False)
    for i in range(len(descending) - 1, -1, -1):
        low, high = bound[f"b{i}"], row[f"b{i}"]
        equal = low.eqNullSafe(high)
        if descending[i]:
            low, high = high, low
        before = F.coalesce(low < high, low.isNull() & high.isNotNull()) | (equal & before)
    return before


def _literal(value, kind: str) -> str:
    """A value as SQL text; its characters in hexadecimal, so none of them can end the literal."""
    return f"CAST({'NULL' if value is None else f"CAST(X'{str(value).encode().hex()}' AS STRING)"} AS {kind})"


def _with_range(df: DataFrame, spec, num_ranges: int | None) -> DataFrame:
    """Add ``__rng``: the range of the row's sort values, monotone in the ordering.

    Boundaries are rows of a bounded random sample. They hold as many leading
    sort columns as it takes to tell them apart, so rows that tie
    on the first column are still dealt to several ranges.
    """
    parts = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked, width = [], 1
    if parts > 1:
        keys = df.select(*[c.alias(f"b{i}") for i, (c, _) in enumerate(spec)])
        drawn = keys.orderBy(F.rand(17)).limit(SAMPLE_PER_RANGE * parts)
        sample = drawn.orderBy(*_sort([(F.col(f"b{i}"), d) for i, (_, d) in enumerate(spec)])).collect()
        picked = list(dict.fromkeys(tuple(sample[i * len(sample) // parts]) for i in range(1, parts) if sample))
        while width < len(spec) and len({row[:width] for row in picked}) < len(picked):
            width += 1
    if not picked:
        return df.withColumn("__rng", F.lit(0))
    types = [field.dataType.simpleString() for field in keys.schema]
    structs = ("named_struct(" + ", ".join(f"'b{i}', {_literal(v, t)}" for i, (v, t) in enumerate(zip(row[:width], types))) + ")"
               for row in picked)
    # one literal array: the plan's depth does not depend on the number of ranges
    bounds = F.expr(f"array({', '.join(structs)})")
    row = F.struct(*[c.alias(f"b{i}") for i, (c, _) in enumerate(spec[:width])])
    descending = [d for _, d in spec[:width]]
    # the row goes in as an argument: Catalyst loses track of columns that only a lambda names
    passed = F.zip_with(bounds, F.array_repeat(row, len(picked)), lambda b, r: _precedes(b, r, descending))
    return df.withColumn("__rng", F.size(F.filter(passed, lambda p: p)))


def with_running_totals(
    df: DataFrame,
    order: Sequence,
    sums: dict[str, str | Column],
    num_ranges: int | None = None,
) -> DataFrame:
    """Add running sums in ``order`` (each inclusive of the row).

    A running sum of ``F.lit(1)`` in a total order is the row's position.
    """
    spec = _spec(order)
    exprs = {n: (F.col(m) if isinstance(m, str) else m) for n, m in sums.items()}
    staged = _with_range(df.withColumns({f"__m_{n}": e for n, e in exprs.items()}), spec, num_ranges)
    per_range = staged.groupBy("__rng").agg(*[F.sum(f"__m_{n}").alias(f"__s_{n}") for n in exprs])
    earlier = Window.orderBy("__rng").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = per_range.select("__rng", *[F.sum(f"__s_{n}").over(earlier).alias(f"__o_{n}") for n in exprs])
    within = Window.partitionBy("__rng").orderBy(*_sort(spec)).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumns({f"__l_{n}": F.sum(f"__m_{n}").over(within) for n in exprs})
    # offsets has one row per range: its size is a setting, not the data's
    out = local.join(F.broadcast(offsets), "__rng")
    out = out.withColumns({
        n: F.col(f"__l_{n}") + F.coalesce(F.col(f"__o_{n}"), F.lit(0).cast(local.schema[f"__l_{n}"].dataType))
        for n in exprs
    })
    helper = ["__rng"] + [f"__{k}_{n}" for n in exprs for k in ("m", "l", "o")]
    return out.drop(*helper)


def with_running_total(df: DataFrame, order: Sequence, measure: str | Column, name: str,
                       num_ranges: int | None = None) -> DataFrame:
    """Add the running sum of ``measure`` in ``order`` (inclusive of the row)."""
    return with_running_totals(df, order, {name: measure}, num_ranges)


def with_position(df: DataFrame, order: Sequence, name: str = "position",
                  num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based global row position in ``order`` (make the ordering total)."""
    out = with_running_totals(df, order, {name: F.lit(1).cast("long")}, num_ranges)
    return out


def rank_buckets(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    q: int = 5,
    name: str = "bucket",
) -> DataFrame:
    """Equal-size groups by rank among non-NULL values: max(1, ceil(q (r-1)/(n-1))).

    Ties on the value are broken by ``tiebreak``, so equal values may be split.
    Rows with a NULL value are dropped. ``n`` is a scalar subquery, evaluated
    once, so no join is needed to attach it.
    """
    present = df.where(F.col(value).isNotNull())
    ranked = with_position(present, [value, *tiebreak], name="__r")
    n = present.agg(F.count(F.lit(1))).scalar()
    bucket = F.greatest(F.lit(1), F.ceil(F.try_divide(F.lit(q) * (F.col("__r") - 1), n - 1)))
    return ranked.withColumn(name, F.coalesce(bucket, F.lit(1)).cast("int")).drop("__r")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row of exact, linearly interpolated quantiles of non-NULL ``value``.

    Works on the distinct values and their counts, ordered globally with a
    running count, so no task ever holds all values. Column ``q{i}`` holds
    the quantile of ``probs[i]``; all are NULL without values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__c"))
    cum = with_running_total(counts, [value], "__c", "__cum")
    n = counts.agg(F.sum("__c")).scalar()
    heights = [(n - 1) * F.lit(float(p)) for p in probs]
    targets = []
    for i, h in enumerate(heights):
        targets.append(F.struct(F.lit(2 * i).alias("k"), F.floor(h).alias("pos")))
        targets.append(F.struct(F.lit(2 * i + 1).alias("k"), F.ceil(h).alias("pos")))
    hits = (
        cum.select(F.col(value).cast("double").alias("v"),
                   (F.col("__cum") - F.col("__c")).alias("start"), "__cum",
                   F.explode(F.array(*targets)).alias("t"))
        .where((F.col("t.pos") >= F.col("start")) & (F.col("t.pos") < F.col("__cum")))
    )
    found = hits.agg(F.map_from_entries(F.collect_list(F.struct("t.k", "v"))).alias("m"))
    out = []
    for i, h in enumerate(heights):
        lo = F.try_element_at("m", F.lit(2 * i))
        hi = F.try_element_at("m", F.lit(2 * i + 1))
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(f"q{i}"))
    return found.select(*out)
