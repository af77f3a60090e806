"""Chart datasets behind the insight report, and their summary figures.

Order-grain work (counting, binning, banding, ranking sellers) stays in
Spark; only results whose size is bounded by the calendar, the 7 x 24 grid,
the delay bands or the category list are ever ordered in one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import delay_band, weekday_monday0
from marketlake.operators import (
    centered_mean,
    correlation,
    densify_days,
    exact_quantiles,
    hex_cells,
    rank_buckets,
    with_running_totals,
)
from marketlake.plans.kpis import active

DAILY_START = "2017-01-01"
DAILY_END = "2018-08-31"
# Typical autumn days used as the baseline for the peak day.
BASELINE_START = "2017-10-01"
BASELINE_END = "2017-11-15"
PARETO_POINTS = {"top_1pct": 0.01, "top_10pct": 0.10, "top_20pct": 0.20}


def daily_orders(fact_orders: DataFrame, start: str = DAILY_START, end: str = DAILY_END) -> DataFrame:
    """Active orders per day, zero-filled between the first and last busy day, with a centred 7-day mean."""
    counted = active(fact_orders).where(F.col("date_key").between(F.lit(start).cast("date"),
                                                                  F.lit(end).cast("date")))
    per_day = counted.groupBy("date_key").agg(F.count(F.lit(1)).alias("orders"))
    dense = densify_days(per_day, "date_key", {"orders": 0})
    return centered_mean(dense, "date_key", "orders", 7, "avg_7d").select("date_key", "orders", "avg_7d")


def peak_day(daily: DataFrame, baseline_start: str = BASELINE_START, baseline_end: str = BASELINE_END) -> DataFrame:
    """Busiest day (earliest on a tie), its ratio to the autumn median, a late-November flag, total orders."""
    base = daily.where(F.col("date_key").between(F.lit(baseline_start).cast("date"),
                                                 F.lit(baseline_end).cast("date")))
    median = base.agg(F.median("orders")).scalar()
    best = F.max(F.struct(F.col("orders"), (-F.unix_date("date_key")).alias("neg"), F.col("date_key")))
    peak = daily.agg(best.alias("b"), F.sum("orders").alias("total_orders"))
    return peak.select(
        F.col("b.date_key").alias("peak_date"),
        F.col("b.orders").alias("peak_orders"),
        median.cast("double").alias("baseline_median"),
        F.try_divide(F.col("b.orders").cast("double"), median.cast("double")).alias("peak_ratio"),
        ((F.month("b.date_key") == 11) & F.dayofmonth("b.date_key").between(22, 28)).alias("is_black_friday"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
    )


def weekday_hour_grid(clean_orders: DataFrame) -> DataFrame:
    """Order counts for every weekday (Monday = 0) and hour, 168 rows, zeros included."""
    stamped = clean_orders.where(F.col("purchase_ts").isNotNull())
    counts = stamped.groupBy(weekday_monday0("purchase_ts").alias("weekday"),
                             F.hour("purchase_ts").alias("hour")).agg(F.count(F.lit(1)).alias("orders"))
    cells = clean_orders.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return (cells.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("orders", F.lit(0)).alias("orders")))


def purchase_slot_summary(grid: DataFrame) -> DataFrame:
    """Busiest cell (smallest weekday, then hour, on a tie), weekend share, night share."""
    best = F.max(F.struct(F.col("orders"), (-F.col("weekday")).alias("w"), (-F.col("hour")).alias("h"),
                          F.col("weekday"), F.col("hour")))
    total = F.sum("orders").cast("double")
    return grid.agg(
        best.alias("b"),
        F.try_divide(F.sum(F.when(F.col("weekday").isin(5, 6), F.col("orders"))).cast("double"), total)
        .alias("weekend_share"),
        F.try_divide(F.sum(F.when(F.col("hour") <= 5, F.col("orders"))).cast("double"), total)
        .alias("night_share"),
    ).select(F.col("b.weekday").alias("top_weekday"), F.col("b.hour").alias("top_hour"),
             F.coalesce("weekend_share", F.lit(0.0)).alias("weekend_share"),
             F.coalesce("night_share", F.lit(0.0)).alias("night_share"))


def delivery_hexbin_map(fact_orders: DataFrame, dim_customer: DataFrame, gridsize: int = 70,
                        min_count: int = 3) -> DataFrame:
    """Mean delivery days of delivered orders per hexagonal cell of the buyer's latest position."""
    points = (fact_orders.where((F.col("order_status") == "delivered") & F.col("delivery_days").isNotNull())
              .select("customer_unique_id", "delivery_days")
              .join(dim_customer.select("customer_unique_id", "lat", "lng"), "customer_unique_id")
              .where(F.col("lat").isNotNull() & F.col("lng").isNotNull()))
    binned = hex_cells(points, "lng", "lat", gridsize)
    all_orders = points.agg(F.count(F.lit(1))).scalar()
    median = exact_quantiles(points, "delivery_days", [0.5]).scalar()
    cells = binned.groupBy("lattice", "i", "j").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("delivery_days").alias("avg_delivery_days"))
    return cells.where(F.col("orders") >= min_count).select(
        "lattice", "i", "j", "orders", "avg_delivery_days",
        all_orders.alias("all_orders"), median.alias("median_delivery_days"))


def _rated_deliveries(fact_orders: DataFrame) -> DataFrame:
    return fact_orders.where((F.col("order_status") == "delivered") & F.col("delivery_delay_days").isNotNull()
                             & F.col("review_score").isNotNull())


def score_distribution_by_delay(fact_orders: DataFrame) -> DataFrame:
    """Share of each score 1-5 per delay band (five rows per band that has orders)."""
    rated = _rated_deliveries(fact_orders).select(delay_band("delivery_delay_days").alias("band"),
                                                  "review_score")
    counts = rated.groupBy("band", "review_score").agg(F.count(F.lit(1)).alias("n"))
    bands = rated.groupBy("band").agg(F.count(F.lit(1)).alias("band_orders"))
    cells = bands.select("band", "band_orders",
                         F.explode(F.sequence(F.lit(1), F.lit(5))).alias("review_score"))
    joined = cells.join(counts, ["band", "review_score"], "left")
    return joined.select("band", "review_score",
                         (F.coalesce("n", F.lit(0)) / F.col("band_orders")).alias("share"), "band_orders")


def bad_review_contrast(fact_orders: DataFrame) -> DataFrame:
    """Share of 1-2 star reviews on time (delay <= 0) against 15+ days late."""
    rated = _rated_deliveries(fact_orders)
    bad = (F.col("review_score") <= 2).cast("double")
    delay = F.col("delivery_delay_days")
    return rated.agg(F.avg(F.when(delay <= 0, bad)).alias("bad_share_on_time"),
                     F.avg(F.when(delay >= 15, bad)).alias("bad_share_very_late"))


def seller_pareto(kpi_sellers: DataFrame) -> DataFrame:
    """Cumulative GMV share by seller rank (GMV > 0), biggest first."""
    kept = kpi_sellers.where(F.col("gmv") > 0).select("seller_id", "state", "gmv")
    n = kept.agg(F.count(F.lit(1))).scalar()
    total = kept.agg(F.sum("gmv")).scalar()
    ranked = with_running_totals(kept, [("gmv", "desc"), "seller_id", "state"],
                                 {"rank": F.lit(1).cast("long"), "cum_gmv": F.col("gmv")})
    return ranked.select(
        "seller_id", "state", F.col("rank").cast("bigint").alias("rank"),
        (F.col("rank") / n).cast("double").alias("pct_sellers"),
        (F.col("cum_gmv").cast("double") / total.cast("double")).alias("pct_gmv"),
    )


def pareto_landmarks(pareto: DataFrame, points: dict[str, float] | None = None) -> DataFrame:
    """GMV share of the top p of sellers, and the smallest seller share holding half of GMV."""
    points = points or PARETO_POINTS
    n = pareto.agg(F.count(F.lit(1))).scalar()
    # target ranks are projected first: aggregates may not take subqueries as arguments
    staged = pareto.withColumns({f"__t_{name}": F.ceil(n * F.lit(p)) for name, p in points.items()})
    aggs = [F.max(F.when(F.col("rank") == F.col(f"__t_{name}"), F.col("pct_gmv"))).alias(name)
            for name in points]
    aggs.append(F.min(F.when(F.col("pct_gmv") >= 0.5, F.col("pct_sellers"))).alias("half_gmv"))
    wide = staged.agg(*aggs)
    names = list(points) + ["half_gmv"]
    entries = F.array(*[F.struct(F.lit(k).alias("landmark"), F.col(k).cast("double").alias("value"))
                        for k in names])
    return wide.select(F.inline(entries))


def category_quality(fact_sales: DataFrame, dim_product: DataFrame, fact_orders: DataFrame,
                     min_orders: int = 500) -> DataFrame:
    """Per category with enough delivered orders: order-level late share and review, line GMV."""
    lines = fact_sales.join(dim_product.select("product_id", "category"), "product_id")
    pairs = lines.select("order_id", "category").distinct()
    delivered = fact_orders.where(F.col("order_status") == "delivered").select("order_id", "is_late",
                                                                               "review_score")
    per_order = pairs.join(delivered, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        (100 * F.avg(F.col("is_late").cast("double"))).alias("pct_late"),
        F.avg("review_score").alias("avg_review"),
    )
    gmv = (lines.where(F.col("order_status") == "delivered").groupBy("category")
           .agg(F.sum("total_value").cast("double").alias("gmv")))
    joined = per_order.join(gmv, "category", "left")
    return joined.where((F.col("category") != "unknown") & (F.col("orders") >= min_orders)).select(
        "category", "orders", "pct_late", "avg_review", "gmv")


def category_summary(categories: DataFrame) -> DataFrame:
    """Correlation of late share and review, both medians, and the standout categories.

    The input has one row per qualifying category, a list bounded by the
    fixed category lookup, so the small top-n picks are cheap.
    """
    def pick(order, k):
        return categories.orderBy(*order, F.col("category")).limit(k).select("category")

    standouts = reduce(DataFrame.unionByName, [
        pick([F.col("gmv").desc()], 4),
        pick([F.col("avg_review").asc()], 2),
        pick([F.col("avg_review").desc()], 1),
    ]).agg(F.array_sort(F.collect_set("category"))).scalar()
    return categories.agg(
        F.count(F.lit(1)).alias("categories"),
        correlation("pct_late", "avg_review").alias("r"),
        F.median("pct_late").cast("double").alias("median_pct_late"),
        F.median("avg_review").cast("double").alias("median_avg_review"),
    ).withColumn("standouts", F.coalesce(standouts, F.array().cast("array<string>")))


def label_rate_by_distance(base_features: DataFrame) -> DataFrame:
    """Bad-review rate per distance quintile (exact quantile edges) with the overall rate."""
    probs = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
    edges_row = exact_quantiles(base_features, "distance_km", probs)
    # one scalar subquery (an array of all edges), projected once and then referenced
    edge_list = edges_row.select(F.array(*[f"q{i}" for i in range(len(probs))])).scalar()
    staged = base_features.select("distance_km", "label", edge_list.alias("__e"))
    d = F.col("distance_km")
    bucket = F.when(d.isNull(), F.lit(None))
    for k in range(1, 6):
        bucket = bucket.when(d <= F.get("__e", k), F.lit(k))
    banded = staged.withColumn("bucket", bucket.cast("int")).where(F.col("bucket").isNotNull())
    rates = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("orders"), F.avg("label").alias("bad_rate"),
                                         F.first("__e").alias("__e"))
    overall = base_features.agg(F.avg("label").cast("double").alias("overall_bad_rate"))
    return rates.select("bucket", F.get("__e", F.col("bucket") - 1).alias("lower_km"),
                        F.get("__e", F.col("bucket")).alias("upper_km"), "orders", "bad_rate",
                        overall.scalar().alias("overall_bad_rate"))


def label_rate_by_feature(extended: DataFrame) -> DataFrame:
    """Bad-review rate per rank quintile of two rates and per shipped-late flag."""
    overall = extended.agg(F.avg("label")).scalar()
    parts = []
    for feature in ("seller_past_bad_rate", "state_late_rate_30d"):
        ranked = rank_buckets(extended.select("order_id", feature, "label"), feature, ["order_id"])
        parts.append(ranked.groupBy("bucket").agg(F.count(F.lit(1)).alias("orders"),
                                                  F.avg("label").alias("bad_rate"))
                     .withColumn("feature", F.lit(feature)))
    flag = extended.where(F.col("seller_shipped_late").isNotNull())
    parts.append(flag.groupBy(F.col("seller_shipped_late").cast("int").alias("bucket"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.avg("label").alias("bad_rate"))
                 .withColumn("feature", F.lit("seller_shipped_late")))
    return reduce(DataFrame.unionByName, parts).select(
        "feature", "bucket", "orders", "bad_rate", overall.cast("double").alias("overall_bad_rate"))


def build_insight_datasets(m, warehouse) -> DataFrame:
    """Write the six chart datasets (replacing each) and report their row counts."""
    from marketlake.operators import row_count

    daily = daily_orders(m.fact_orders)
    datasets = {
        "daily_orders": daily,
        "weekday_hour_grid": weekday_hour_grid(m.clean_orders),
        "delivery_hexbin_map": delivery_hexbin_map(m.fact_orders, m.dim_customer),
        "score_distribution_by_delay": score_distribution_by_delay(m.fact_orders),
        "seller_pareto": seller_pareto(m.kpi_sellers),
        "category_quality": category_quality(m.fact_sales, m.dim_product, m.fact_orders),
    }
    written = {n: warehouse.overwrite(df, "insights", n) for n, df in datasets.items()}
    return reduce(DataFrame.unionByName, [row_count(df, n, "dataset") for n, df in written.items()])
