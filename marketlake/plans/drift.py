"""How far the inputs of the bad-review model have moved since its training period.

Numbers fall into bands between the training deciles, categories are bands of
their own, and so is a missing value. The population stability index of a
month sums (q - p) ln(q / p) over the bands, with p and q the
shares of all training rows and of the month's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators import with_running_totals
from marketlake.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from marketlake.plans.preprocess import SPLIT_CUTOFF

LEAST_SHARE = 0.0001


def training_edges(values: DataFrame) -> DataFrame:
    """Per ``feature`` the distinct smallest values with one to nine tenths of its non-NULL values at or below.

    Counts per value are summed along one global order of (feature, value), so
    no task holds all values of a feature.
    """
    counts = values.where("value is not null").groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    running = with_running_totals(counts, ["feature", "value"], {"upto": "n"})
    # one row per feature: its count, and the count of the features before it
    totals = running.groupBy("feature").agg(F.sum("n").alias("all"), F.min(F.col("upto") - F.col("n")).alias("before"))
    within = running.join(F.broadcast(totals), "feature").withColumn("within", F.col("upto") - F.col("before"))
    edges = [F.min(F.when(10 * F.col("within") >= k * F.col("all"), F.col("value"))) for k in range(1, 10)]
    return within.groupBy("feature").agg(F.array_distinct(F.array(*edges)).alias("edges"))


def feature_bands(base: DataFrame, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Rows per ``feature``, ``month`` (NULL for the whole training period) and ``band``."""
    day = F.col("date_key")
    month = F.when(day >= F.lit(cutoff).cast("date"), F.trunc(day, "month")).alias("month")
    dated = base.where(day.isNotNull())
    numbers = dated.select(month, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES])))
    edges = training_edges(numbers.where("month is null"))
    banded = numbers.join(F.broadcast(edges), "feature", "left").withColumn(
        "band", F.when(F.col("value").isNotNull(), F.coalesce(F.size(F.filter("edges", lambda e: e < F.col("value"))), F.lit(0)))
        .cast("string"))
    texts = dated.select(month, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("band")) for c in CATEGORICAL_FEATURES])))
    columns = ["feature", "month", "band"]
    return reduce(DataFrame.union, [t.select(columns) for t in (banded, texts)]).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def feature_drift(base: DataFrame, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Stability index ``psi`` of every feature in every month from the cutoff on; 0 for equal distributions."""
    bands = feature_bands(base, cutoff).withColumn("band", F.array("band"))  # an array, so that NULL joins with NULL
    size = bands.groupBy("feature", "month").agg(F.sum("n").alias("rows"))
    trained = bands.where("month is null").select("feature", "band", F.col("n").alias("then"))
    later = bands.where("month is not null").select("feature", "month", "band", F.col("n").alias("now"))
    months = size.where("month is not null")
    pairs = months.select("feature", "month").join(trained.select("feature", "band"), "feature").union(
        later.select("feature", "month", "band")).distinct()
    all_trained = size.where("month is null").select("feature", F.col("rows").alias("trained_rows"))

    def share(n: str, of: str) -> F.Column:
        return F.greatest(F.coalesce(F.try_divide(n, of), F.lit(0.0)), F.lit(LEAST_SHARE))

    both = (pairs.join(trained, ["feature", "band"], "left").join(later, ["feature", "month", "band"], "left")
            .join(months, ["feature", "month"]).join(all_trained, "feature", "left")
            .withColumns({"p": share("then", "trained_rows"), "q": share("now", "rows")}))
    return both.groupBy("feature", "month", "rows").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))
