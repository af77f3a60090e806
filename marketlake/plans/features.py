"""Point-in-time features for predicting bad reviews at the moment of delivery.

Every feature row is one delivered, reviewed order. Features may only use
what was known when the order was delivered: history comes from events
strictly before the delivery time, computed with running sums rather than
an inequality self-join (see ``operators.history``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import days_between, haversine_km, parse_timestamp, smoothed_rate
from marketlake.operators import arg_max, dedupe_latest, history_before, trailing_sum
from marketlake.plans.star import positions

PRIOR_CUTOFF = "2018-05-01 00:00:00"
SELLER_PRIOR_WEIGHT = 10.0
REGION_PRIOR_WEIGHT = 20.0
REGION_DAYS = 30

NUMERIC_FEATURES = (
    "order_value", "freight_value", "freight_ratio", "items_qty", "sellers_qty", "max_installments",
    "promised_days", "delivery_days", "delivery_delay_days", "same_state", "distance_km",
)
CATEGORICAL_FEATURES = ("main_payment_type", "main_category", "customer_state", "seller_state")
BASE_COLUMNS = (
    "order_id", "date_key", "order_value", "freight_value", "freight_ratio", "items_qty", "sellers_qty",
    "max_installments", "main_payment_type", "promised_days", "delivery_days", "delivery_delay_days",
    "main_category", "customer_state", "seller_state", "same_state", "distance_km", "label",
)
# The thirteen added columns, in five named groups.
FEATURE_GROUPS = {
    "seller_history": ("seller_past_bad_rate", "seller_past_late_rate", "seller_past_reviews",
                       "seller_tenure_days"),
    "seller_shipped_late": ("seller_shipped_late",),
    "regional_logistics": ("state_late_rate_30d",),
    "purchase_calendar": ("purchase_month", "purchase_dow", "purchase_hour"),
    "product_attributes": ("photos_qty", "description_length", "weight_g", "volume_cm3"),
}
ADDED_FEATURES = tuple(c for cols in FEATURE_GROUPS.values() for c in cols)


def main_item(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Seller, product and category of each order's highest-priced line (ties: highest line number)."""
    best = arg_max(lines, ["order_id"], ["seller_id", "product_id"], ["price", "order_item_id"])
    return best.join(dim_product.select("product_id", F.col("category").alias("main_category")),
                     "product_id", "left").select("order_id", "seller_id", "product_id", "main_category")


def base_features(m) -> DataFrame:
    """One row per delivered, reviewed order with eleven numeric and four categorical features."""
    fo = m.fact_orders.where((F.col("order_status") == "delivered") & F.col("review_score").isNotNull()
                             & F.col("delivery_days").isNotNull())
    buyer = (m.clean_orders.select("order_id", "customer_id", "purchase_ts", "estimated_delivery_ts")
             .join(m.clean_buyers.select("customer_id", "zip_prefix", F.col("state").alias("customer_state")),
                   "customer_id"))
    buyer = buyer.join(positions(m.geo_centroids).withColumnsRenamed({"lat": "c_lat", "lng": "c_lng"}),
                       "zip_prefix", "left")
    sold = m.fact_sales.join(m.dim_product.select("product_id", "category"), "product_id")
    main = arg_max(sold, ["order_id"], ["seller_id", "category"], ["price", "order_item_id"])
    main = main.join(m.dim_seller.select("seller_id", F.col("state").alias("seller_state"),
                                         F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")), "seller_id")
    joined = fo.join(buyer, "order_id").join(main, "order_id")
    ratio = F.round(F.try_divide(F.col("freight_value"), F.col("order_value")), 3).cast("double")
    same = F.when(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull(),
                  (F.col("customer_state") == F.col("seller_state")).cast("int"))
    return joined.select(
        "order_id", "date_key", "order_value", "freight_value", ratio.alias("freight_ratio"),
        "items_qty", "sellers_qty", "max_installments", "main_payment_type",
        days_between("estimated_delivery_ts", "purchase_ts").alias("promised_days"),
        "delivery_days", "delivery_delay_days", F.col("category").alias("main_category"),
        "customer_state", "seller_state", same.alias("same_state"),
        haversine_km("c_lat", "c_lng", "s_lat", "s_lng").alias("distance_km"),
        F.coalesce(F.col("is_bad_review").cast("int"), F.lit(0)).alias("label"),
    )


def order_timeline(clean_orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Purchase, carrier pickup and delivery times with the late flag; pickup from the raw orders."""
    pickups = dedupe_latest(
        raw_orders.where(F.col("order_id").isNotNull()).select("order_id", "order_delivered_carrier_date",
                                                               "landed_at"),
        ["order_id"], ["landed_at"])
    pickups = pickups.select("order_id", parse_timestamp("order_delivered_carrier_date").alias("carrier_ts"))
    return clean_orders.join(pickups, "order_id", "left").select(
        "order_id", "customer_id", "purchase_ts", "delivered_ts", "carrier_ts",
        (F.col("delivery_delay_days") > 0).alias("is_late"))


def training_priors(reviews: DataFrame, timeline: DataFrame, cutoff: str = PRIOR_CUTOFF) -> DataFrame:
    """Bad-review rate of reviews answered, and late rate of orders delivered, before the cutoff."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    bad = (reviews.where(F.col("answered_ts") < cut)
           .agg(F.avg((F.col("review_score") <= 2).cast("double"))).scalar())
    late = (timeline.where((F.col("delivered_ts") < cut) & F.col("is_late").isNotNull())
            .agg(F.avg(F.col("is_late").cast("double"))).scalar())
    return reviews.sparkSession.range(1).select(bad.alias("prior_bad"), late.alias("prior_late"))


def _seller_orders(lines: DataFrame) -> DataFrame:
    """Distinct (seller, order) pairs: an order counts once per seller however many lines."""
    return lines.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()


def seller_history(base: DataFrame, main: DataFrame, lines: DataFrame, timeline: DataFrame,
                   reviews: DataFrame, priors: DataFrame, weight: float = SELLER_PRIOR_WEIGHT) -> DataFrame:
    """Main seller's past review count and smoothed bad and late rates, strictly before delivery."""
    probes = (base.select("order_id").join(main.select("order_id", "seller_id"), "order_id")
              .join(timeline.select("order_id", "delivered_ts"), "order_id"))
    pairs = _seller_orders(lines)
    reviewed = pairs.join(reviews.select("order_id", "answered_ts", "review_score"), "order_id").select(
        "seller_id", F.col("answered_ts").alias("ts"), F.lit(1).alias("reviews"),
        (F.col("review_score") <= 2).cast("int").alias("bad"),
        F.lit(0).alias("deliveries"), F.lit(0).alias("late"))
    delivered = (pairs.join(timeline.select("order_id", "delivered_ts", "is_late"), "order_id")
                 .where(F.col("is_late").isNotNull())
                 .select("seller_id", F.col("delivered_ts").alias("ts"), F.lit(0).alias("reviews"),
                         F.lit(0).alias("bad"), F.lit(1).alias("deliveries"),
                         F.col("is_late").cast("int").alias("late")))
    events = reviewed.unionByName(delivered)
    past = history_before(probes.withColumnRenamed("delivered_ts", "ts"), events, "order_id", "seller_id",
                          "ts", ["reviews", "bad", "deliveries", "late"])
    # The order's own review, when answered before its delivery, is not history.
    own = (probes.join(reviews.select("order_id", "answered_ts", "review_score"), "order_id")
           .where(F.col("answered_ts") < F.col("delivered_ts"))
           .select("order_id", F.lit(1).alias("own_reviews"),
                   (F.col("review_score") <= 2).cast("int").alias("own_bad")))
    prior_bad = priors.select("prior_bad").scalar()
    prior_late = priors.select("prior_late").scalar()
    hist = past.join(own, "order_id", "left").select(
        "order_id",
        (F.col("reviews") - F.coalesce("own_reviews", F.lit(0))).alias("past_reviews"),
        (F.col("bad") - F.coalesce("own_bad", F.lit(0))).alias("past_bad"),
        F.col("deliveries").alias("past_deliveries"), F.col("late").alias("past_late"))
    return probes.join(hist, "order_id").select(
        "order_id", "seller_id",
        F.col("past_reviews").cast("bigint").alias("seller_past_reviews"),
        smoothed_rate("past_bad", "past_reviews", prior_bad, weight).alias("seller_past_bad_rate"),
        smoothed_rate("past_late", "past_deliveries", prior_late, weight).alias("seller_past_late_rate"))


def seller_tenure(base: DataFrame, main: DataFrame, lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """Calendar days from the main seller's first sale (any status) to this order's purchase."""
    first = (_seller_orders(lines).join(timeline.select("order_id", "purchase_ts"), "order_id")
             .groupBy("seller_id").agg(F.min("purchase_ts").alias("first_sale_ts")))
    probes = (base.select("order_id").join(main.select("order_id", "seller_id"), "order_id")
              .join(timeline.select("order_id", "purchase_ts"), "order_id"))
    return probes.join(first, "seller_id", "left").select(
        "order_id", "seller_id", days_between("purchase_ts", "first_sale_ts").alias("seller_tenure_days"))


def seller_shipped_late(lines: DataFrame, timeline: DataFrame) -> DataFrame:
    """1 if the carrier got the order after any line's shipping deadline, 0 if after none."""
    joined = lines.select("order_id", "shipping_limit_ts").join(
        timeline.select("order_id", "carrier_ts"), "order_id")
    late = F.when(F.col("carrier_ts").isNotNull() & F.col("shipping_limit_ts").isNotNull(),
                  (F.col("carrier_ts") > F.col("shipping_limit_ts")).cast("int"))
    return joined.groupBy("order_id").agg(F.max(late).alias("seller_shipped_late"))


def regional_late_rate(base: DataFrame, timeline: DataFrame, buyers: DataFrame, priors: DataFrame,
                       days: int = REGION_DAYS, weight: float = REGION_PRIOR_WEIGHT) -> DataFrame:
    """Smoothed late rate of deliveries in the customer's state over the 30 days before delivery day."""
    delivered = (timeline.where(F.col("delivered_ts").isNotNull())
                 .join(buyers.select("customer_id", "state"), "customer_id")
                 .where(F.col("state").isNotNull())
                 .select("state", F.to_date("delivered_ts").alias("day"),
                         F.coalesce(F.col("is_late").cast("int"), F.lit(0)).alias("late")))
    daily = delivered.groupBy("state", "day").agg(F.count(F.lit(1)).alias("delivered"),
                                                  F.sum("late").alias("late"))
    probes = (base.select("order_id", F.col("customer_state").alias("state"))
              .join(timeline.select("order_id", F.to_date("delivered_ts").alias("day")), "order_id"))
    probe_days = probes.select("state", "day").where(F.col("state").isNotNull()).distinct().select(
        "state", "day", F.lit(0).cast("long").alias("delivered"), F.lit(0).cast("long").alias("late"))
    calendar = daily.unionByName(probe_days).groupBy("state", "day").agg(
        F.sum("delivered").alias("delivered"), F.sum("late").alias("late"))
    windowed = trailing_sum(calendar, ["state"], "day", ["delivered", "late"], days)
    prior_late = priors.select("prior_late").scalar()
    joined = probes.join(windowed, ["state", "day"], "left")
    return joined.select("order_id", smoothed_rate(F.coalesce(f"late_{days}d", F.lit(0)),
                                                   F.coalesce(f"delivered_{days}d", F.lit(0)),
                                                   prior_late, weight).alias("state_late_rate_30d"))


def purchase_calendar(base: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Month, weekday (Sunday = 1) and hour of purchase."""
    return base.select("order_id").join(clean_orders.select("order_id", "purchase_ts"), "order_id").select(
        "order_id", F.month("purchase_ts").alias("purchase_month"),
        F.dayofweek("purchase_ts").alias("purchase_dow"), F.hour("purchase_ts").alias("purchase_hour"))


def product_attributes(base: DataFrame, main: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Photos, description length, weight and volume of the main product."""
    return (base.select("order_id").join(main.select("order_id", "product_id"), "order_id", "left")
            .join(dim_product.select("product_id", "photos_qty", "description_length", "weight_g", "volume_cm3"),
                  "product_id", "left")
            .select("order_id", "photos_qty", "description_length", "weight_g", "volume_cm3"))


class FeatureSet:
    """All feature tables of one marketplace model, built lazily and shared."""

    def __init__(self, m, raw_orders: DataFrame, cutoff: str = PRIOR_CUTOFF, stage=None):
        self.m = m
        self.raw_orders = raw_orders
        self.cutoff = cutoff
        self.stage = stage  # optional (name, build) -> stored DataFrame, to cut lineage
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = self.stage(name, build) if self.stage else build()
        return self._cache[name]

    @property
    def base(self) -> DataFrame:
        return self._get("base", lambda: base_features(self.m))

    @property
    def main(self) -> DataFrame:
        return self._get("main", lambda: main_item(self.m.clean_order_lines, self.m.dim_product))

    @property
    def timeline(self) -> DataFrame:
        return self._get("timeline", lambda: order_timeline(self.m.clean_orders, self.raw_orders))

    @property
    def priors(self) -> DataFrame:
        return self._get("priors", lambda: training_priors(self.m.clean_reviews, self.timeline, self.cutoff))

    @property
    def history(self) -> DataFrame:
        return self._get("history", lambda: seller_history(
            self.base, self.main, self.m.clean_order_lines, self.timeline, self.m.clean_reviews, self.priors))

    @property
    def tenure(self) -> DataFrame:
        return self._get("tenure", lambda: seller_tenure(self.base, self.main, self.m.clean_order_lines,
                                                         self.timeline))

    @property
    def shipped_late(self) -> DataFrame:
        return self._get("shipped_late", lambda: seller_shipped_late(self.m.clean_order_lines, self.timeline))

    @property
    def regional(self) -> DataFrame:
        return self._get("regional", lambda: regional_late_rate(self.base, self.timeline, self.m.clean_buyers,
                                                                self.priors))

    @property
    def calendar(self) -> DataFrame:
        return self._get("calendar", lambda: purchase_calendar(self.base, self.m.clean_orders))

    @property
    def product(self) -> DataFrame:
        return self._get("product", lambda: product_attributes(self.base, self.main, self.m.dim_product))

    @property
    def extended(self) -> DataFrame:
        return self._get("extended", lambda: extended_features(self))

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a table by a stored copy (for example the written base features)."""
        self._cache[name] = df


def extended_features(fs: FeatureSet) -> DataFrame:
    """Base features plus the thirteen point-in-time columns, one row per order (all left joins on order_id)."""
    out = (fs.base
           .join(fs.history.select("order_id", "seller_past_bad_rate", "seller_past_late_rate",
                                   "seller_past_reviews"), "order_id", "left")
           .join(fs.tenure.select("order_id", "seller_tenure_days"), "order_id", "left")
           .join(fs.shipped_late, "order_id", "left")
           .join(fs.regional, "order_id", "left")
           .join(fs.calendar, "order_id", "left")
           .join(fs.product, "order_id", "left"))
    return out.select(*BASE_COLUMNS, *ADDED_FEATURES)


def check_feature_grain(base: DataFrame, extended: DataFrame) -> DataFrame:
    """Extended rows must equal base rows and distinct orders."""
    base_rows = base.agg(F.count(F.lit(1))).scalar()
    out = extended.agg(F.count(F.lit(1)).alias("extended_rows"),
                       F.count_distinct("order_id").alias("distinct_orders"))
    return out.select(base_rows.alias("base_rows"), "extended_rows", "distinct_orders",
                      ((base_rows == F.col("extended_rows")) & (F.col("extended_rows") == F.col("distinct_orders")))
                      .alias("passed"))


def profile_features(extended: DataFrame, columns=ADDED_FEATURES) -> DataFrame:
    """Null fraction, mean, min and max of each added column, from one aggregate pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.round(F.avg(v.isNull().cast("double")), 4).alias(f"{c}__n"),
                 F.round(F.avg(v), 3).alias(f"{c}__m"), F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    wide = extended.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("null_fraction"),
                                 F.col(f"{c}__m").alias("mean"), F.col(f"{c}__lo").alias("min"),
                                 F.col(f"{c}__hi").alias("max")) for c in columns])
    return wide.select(F.inline(entries))


def check_no_leakage(extended: DataFrame, lines: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders delivered at or before their main seller's first answered review must show no past reviews."""
    first = (_seller_orders(lines).join(reviews.select("order_id", "answered_ts"), "order_id")
             .groupBy("seller_id").agg(F.min("answered_ts").alias("first_answer")))
    main = arg_max(lines, ["order_id"], ["seller_id"], ["price", "order_item_id"])
    rows = (extended.select("order_id", "seller_past_reviews")
            .join(main, "order_id", "left")
            .join(orders.select("order_id", "delivered_ts"), "order_id", "left")
            .join(first, "seller_id", "left"))
    checked = rows.where(F.col("delivered_ts").isNotNull() & F.col("first_answer").isNotNull()
                         & (F.col("delivered_ts") <= F.col("first_answer")))
    return checked.agg(F.count(F.lit(1)).alias("checked"),
                       F.count_if(F.col("seller_past_reviews") > 0).alias("violations"))
