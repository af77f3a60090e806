"""Metrics of scored tables (label 0/1, score), computed as distributed aggregates.

Rows are first reduced to one row per distinct score (and group), with
label-1 and label-0 weights; ranking metrics then need running sums over
distinct scores in descending order. Without groups those running sums use
the range-partitioned operator; with groups (models, bootstrap replicates)
each group's distinct scores are windowed in their own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import with_running_totals

DEFAULT_THRESHOLD = 0.5


def _score_counts(scored: DataFrame, groups: Sequence[str], weight: str | None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pos = F.when(F.col("label") == 1, w).otherwise(F.lit(0.0))
    neg = F.when(F.col("label") == 0, w).otherwise(F.lit(0.0))
    return scored.groupBy(*groups, "score").agg(F.sum(pos).alias("pos"), F.sum(neg).alias("neg"))


def _descending_cumulative(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add cum_pos and cum_neg: weights of rows scoring at or above each distinct score."""
    sums = {"cum_pos": "pos", "cum_neg": "neg"}
    running = with_running_totals(counts, [*groups, ("score", "desc")], sums)
    if not groups:
        return running
    # the sums run on over all groups, so that no task holds a whole one; take off what lies before each group
    before = running.groupBy(*groups).agg(*[F.min(F.col(c) - F.col(n)).alias(f"before_{n}") for c, n in sums.items()])
    return running.join(before, groups).withColumns({c: F.col(c) - F.col(f"before_{n}") for c, n in sums.items()}).drop(
        *[f"before_{n}" for n in sums.values()])


def ranking_metrics(scored: DataFrame, groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """ROC-AUC (ties count half), step-wise average precision and class totals, per group."""
    groups = list(groups)
    cum = _descending_cumulative(_score_counts(scored, groups, weight), groups)
    # a negative at score s is beaten by positives strictly above s and ties with those at s
    pairs = F.col("neg") * (F.col("cum_pos") - F.col("pos") + 0.5 * F.col("pos"))
    precision_gain = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = cum.groupBy(*groups).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                   F.sum(pairs).alias("pairs"), F.sum(precision_gain).alias("gain"))
    return agg.select(
        *groups,
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("pairs") / (F.col("positives") * F.col("negatives"))).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("gain") / F.col("positives")).alias("average_precision"),
        "positives", "negatives",
    )


def roc_auc(scored: DataFrame) -> DataFrame:
    m = ranking_metrics(scored)
    return m.select("roc_auc", F.col("positives").cast("bigint").alias("positives"),
                    F.col("negatives").cast("bigint").alias("negatives"))


def average_precision(scored: DataFrame) -> DataFrame:
    return ranking_metrics(scored).select("average_precision")


def pr_curve(scored: DataFrame) -> DataFrame:
    """Alerts, true alerts, precision and recall at every distinct score."""
    counts = _score_counts(scored, [], None)
    cum = _descending_cumulative(counts, [])
    total_pos = counts.agg(F.sum("pos")).scalar()
    alerts = F.col("cum_pos") + F.col("cum_neg")
    return cum.select(
        F.col("score").cast("double").alias("threshold"),
        alerts.cast("bigint").alias("alerts"),
        F.col("cum_pos").cast("bigint").alias("true_alerts"),
        (F.col("cum_pos") / alerts).alias("precision"),
        F.when(total_pos > 0, F.col("cum_pos") / total_pos).alias("recall"),
    )


def best_f1_threshold(curve: DataFrame) -> DataFrame:
    """The threshold with the largest F1 = 2PR / (P + R + 1e-9), the lowest one on a tie."""
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-9))
    best = F.max(F.struct(f1.alias("f1"), (-F.col("threshold")).alias("neg"), F.col("threshold"),
                          F.col("precision"), F.col("recall")))
    return curve.where(F.col("recall").isNotNull()).agg(best.alias("b")).select(
        F.col("b.threshold").alias("threshold"), F.col("b.precision").alias("precision"),
        F.col("b.recall").alias("recall"), F.col("b.f1").alias("f1"))


def _alert_stats(scored: DataFrame, threshold: Column, groups: Sequence[str]) -> DataFrame:
    # the threshold is projected first: aggregates may not take subqueries as arguments
    staged = scored.withColumn("threshold", threshold.cast("double"))
    alert = F.col("score") >= F.col("threshold")
    return staged.groupBy(*groups, "threshold").agg(
        F.count_if(alert).alias("alerts"),
        F.count_if(alert & (F.col("label") == 1)).alias("tp"),
        F.count_if(F.col("label") == 1).alias("p"),
    )


def threshold_metrics(scored: DataFrame, thresholds: Sequence[Column | float],
                      groups: Sequence[str] = ()) -> DataFrame:
    """Alerts, precision, recall and F1 of ``score >= t`` for each threshold t."""
    groups = list(groups)
    parts = None
    for t in thresholds:
        tcol = t if isinstance(t, Column) else F.lit(float(t))
        stats = _alert_stats(scored, tcol, groups)
        parts = stats if parts is None else parts.unionByName(stats)
    precision = F.when(F.col("alerts") > 0, F.col("tp") / F.col("alerts")).otherwise(F.lit(0.0))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("p").cast("double"))
    staged = parts.withColumns({"precision": precision, "recall": recall})
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    return staged.select(*groups, "threshold", F.col("alerts").cast("bigint").alias("alerts"),
                         "precision", "recall", f1.alias("f1"))


def confusion_matrix(scored: DataFrame, thresholds: Sequence[Column | float]) -> DataFrame:
    """Rows and share of their label for every (threshold, label, alert) cell; empty cells are 0."""
    parts = None
    for t in thresholds:
        tcol = t if isinstance(t, Column) else F.lit(float(t))
        staged = scored.withColumn("__t", tcol.cast("double"))
        counts = staged.groupBy(F.col("label").cast("int").alias("label"),
                                (F.col("score") >= F.col("__t")).alias("alert")).agg(F.count(F.lit(1)).alias("n"))
        cells = (scored.sparkSession.range(4)
                 .select((F.col("id") / 2).cast("int").alias("label"), (F.col("id") % 2 == 1).alias("alert")))
        filled = cells.join(counts, ["label", "alert"], "left").select(
            tcol.cast("double").alias("threshold"), "label", "alert", F.coalesce("n", F.lit(0)).alias("rows"))
        parts = filled if parts is None else parts.unionByName(filled)
    per_label = Window.partitionBy("threshold", "label")  # 2 rows per partition
    total = F.sum("rows").over(per_label)
    return parts.withColumn("share", F.when(total > 0, F.col("rows") / total).otherwise(F.lit(0.0)))


def bootstrap_gain(scores: DataFrame, base: str, candidates: Sequence[str], reps: int = 300,
                   seed: int = 42) -> DataFrame:
    """Paired bootstrap of the average-precision gain of each candidate model over ``base``.

    ``scores`` holds (model, order_id, label, score) for the same test rows.
    Every replicate draws n positions with replacement from hash(seed,
    replicate, draw) mod n; the draw counts become row weights shared by
    all models, and weighted average precision is computed per replicate
    and model in one grouped pass.
    """
    from marketlake.operators import with_position

    rows = scores.where(F.col("model") == base).select("order_id")
    numbered = with_position(rows, [F.xxhash64("order_id"), "order_id"], "pos")
    n = rows.count()  # one number; sizes the draw table below
    spark = scores.sparkSession
    if n == 0:
        return spark.createDataFrame([], "candidate string, full_gain double, mean_gain double, lower double, "
                                         "upper double, robust boolean")
    # reps * n draws spread over all cores: draw id -> (replicate, hashed position)
    draws = spark.range(reps * n, numPartitions=max(1, spark.sparkContext.defaultParallelism)).select(
        (F.col("id") / F.lit(n)).cast("int").alias("replicate"),
        (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)) + 1).alias("pos"))
    weights = draws.groupBy("replicate", "pos").agg(F.count(F.lit(1)).alias("w"))
    weights = weights.join(numbered, "pos").select("replicate", "order_id", "w")
    models = [base, *candidates]
    picked = scores.where(F.col("model").isin(*models))
    weighted = picked.join(weights, "order_id")
    per_rep = ranking_metrics(weighted, ["replicate", "model"], "w")
    full = ranking_metrics(picked, ["model"])
    rep_ap = per_rep.groupBy("replicate").pivot("model", models).agg(F.first("average_precision"))
    full_ap = full.groupBy().pivot("model", models).agg(F.first("average_precision"))
    out = None
    for c in candidates:
        gains = rep_ap.select((F.col(c) - F.col(base)).alias("g"))
        stats = gains.agg(F.avg("g").alias("mean_gain"),
                          F.percentile("g", [0.025, 0.975]).alias("q"))
        full_gain = full_ap.select((F.col(c) - F.col(base))).scalar()
        row = stats.select(F.lit(c).alias("candidate"), full_gain.alias("full_gain"), "mean_gain",
                           F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"),
                           (F.col("q")[0] > 0).alias("robust"))
        out = row if out is None else out.unionByName(row)
    return out
