"""Model comparison, tuning, ablation, resampling and the run history.

``ModelLab`` holds one feature table, its temporal split and a store for
fitted models and scores, so that the final model is fitted once and then
reused for scoring, thresholds and importance.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.operators import sample_n
from marketlake.plans import evaluation as ev
from marketlake.plans import models as md
from marketlake.plans.features import CATEGORICAL_FEATURES, FEATURE_GROUPS, NUMERIC_FEATURES
from marketlake.plans.preprocess import SPLIT_CUTOFF, expanding_folds, temporal_split, validation_tail

HISTORY_LAYER = "audit"
RUN_HISTORY = "run_history"
RUN_SCHEMA = "run_ts timestamp, run_name string, kind string, name string, text_value string, value double"
MODEL_NAMES = ("logistic_regression", "gradient_boosting", "random_forest", "gradient_boosting_tuned")
PERMUTATION_SAMPLE = 8000
PERMUTATION_REPEATS = 5


def feature_sets() -> dict[str, tuple[str, ...]]:
    """Numeric columns of the seven ablation sets (each also uses the four categorical columns)."""
    base = tuple(NUMERIC_FEATURES)
    sets = {"base": base}
    for group, cols in FEATURE_GROUPS.items():
        sets[f"plus_{group}"] = base + cols
    sets["all_features"] = base + tuple(c for cols in FEATURE_GROUPS.values() for c in cols)
    return sets


class ModelLab:
    """A feature table split in time, with a store for models, scores and run history."""

    def __init__(self, features: DataFrame, warehouse, parallelism: int = 8, tag: str = "base"):
        self.features = temporal_split(features)
        self.train = self.features.where(F.col("split") == "train")
        self.test = self.features.where(F.col("split") == "test")
        self.warehouse = warehouse
        self.parallelism = parallelism
        self.tag = tag

    # -- stored artefacts -------------------------------------------------------------------
    def _model_path(self, name: str) -> str:
        return self.warehouse.path("models", f"{self.tag}_{name}")

    def stored_model(self, name: str, fit) -> md.FittedModel:
        """Load a stored model, or fit and store it."""
        path = self._model_path(name)
        if self.warehouse.exists("models", f"{self.tag}_{name}/meta"):
            return md.load_model(path)
        fitted = fit()
        md.save_model(fitted, path)
        return fitted

    def stored_scores(self, name: str, build) -> DataFrame:
        """Read stored scores, or build, write and read them back."""
        if self.warehouse.exists("scores", f"{self.tag}_{name}"):
            return self.warehouse.read("scores", f"{self.tag}_{name}")
        return self.warehouse.overwrite(build(), "scores", f"{self.tag}_{name}")

    def boosted_scores(self, study: str, sets: Sequence[str], train: DataFrame, rows: DataFrame) -> DataFrame:
        """Scores (with ``model``) of the final settings per feature set; the sets not stored yet are fitted together."""
        stored = {s: f"{study}_{md.GBT_ROUNDS}_rounds_{s}" for s in sets}
        columns = feature_sets()
        lacking = [s for s in sets if not self.warehouse.exists("scores", f"{self.tag}_{stored[s]}")]
        fitted = md.fit_boosted_models(train, [{"name": s, "numeric": columns[s]} for s in lacking]) if lacking else []
        for m in fitted:
            self.stored_scores(stored[m.name], lambda: m.score(rows).withColumn("model", F.lit(m.name)))
        return reduce(DataFrame.unionByName, [self.warehouse.read("scores", f"{self.tag}_{stored[s]}") for s in sets])

    def final_model(self) -> md.FittedModel:
        """The boosted trees with the final settings, fitted on all training rows."""
        return self.stored_model("gradient_boosting", lambda: md.fit_boosted_trees(self.train))

    def test_scores(self, fitted: md.FittedModel) -> DataFrame:
        return fitted.score(self.test)


def record_runs(spark, warehouse, runs: list[tuple[str, dict, dict]], run_ts=None) -> DataFrame:
    """Append (run_name, params, metrics) runs to the run history; earlier rows are never touched."""
    run_ts = run_ts or dt.datetime.now()
    rows = []
    for run_name, params, metrics in runs:
        rows += [(run_ts, run_name, "param", k, str(v), None) for k, v in params.items()]
        rows += [(run_ts, run_name, "metric", k, None, None if v is None else float(v)) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, RUN_SCHEMA)
    return warehouse.append(df, HISTORY_LAYER, RUN_HISTORY)


def read_run_history(spark, warehouse) -> DataFrame:
    try:
        return warehouse.read(HISTORY_LAYER, RUN_HISTORY)
    except AnalysisException:
        return spark.createDataFrame([], RUN_SCHEMA)


def model_metrics(scores: DataFrame, group: str = "model") -> DataFrame:
    """ROC-AUC, average precision, and precision and recall at 0.5, per model."""
    ranking = ev.ranking_metrics(scores, [group]).select(group, "roc_auc", "average_precision")
    at_half = ev.threshold_metrics(scores, [ev.DEFAULT_THRESHOLD], [group]).select(group, "precision", "recall")
    return ranking.join(at_half, group)


def compare_models(scores: DataFrame) -> DataFrame:
    """Leaderboard by test average precision (ties to the model name); one row per model."""
    metrics = model_metrics(scores)
    order = Window.orderBy(F.col("average_precision").desc_nulls_last(), F.col("model"))  # one row per model
    return metrics.select("model", F.row_number().over(order).cast("int").alias("rank"), "roc_auc",
                          "average_precision", "recall", "precision")


def random_search(lab: ModelLab, n_candidates: int = 20, folds: int = 3, seed: int = md.SEED) -> tuple[DataFrame, dict]:
    """Random search over boosted-tree settings, scored by mean average precision over expanding folds.

    Every fit uses all training rows of its fold and all rounds drawn; the
    candidates of a fold are fitted together. Returns the table of candidates
    and the settings of the best (first on a tie), for ``fit_candidate``.
    """
    space = md.search_space(n_candidates, seed)
    fold_rows = expanding_folds(lab.train, folds).cache()

    def scores(fold):
        part = fold_rows.where(F.col("fold") == fold)
        fitted = md.fit_boosted_models(part.where(F.col("role") == "train"),
                                       [{**candidate_settings(c), "name": str(c["candidate"])} for c in space])
        validate = part.where(F.col("role") == "validate")
        return reduce(DataFrame.unionByName, [
            m.score(validate, ("label", "fold")).withColumn("candidate", F.lit(int(m.name))) for m in fitted])

    scored = reduce(DataFrame.unionByName, md.fit_all(
        [lambda f=f: scores(f) for f in range(1, folds + 1)], lab.parallelism)).cache()
    results = ev.ranking_metrics(scored, ["candidate", "fold"]).select("candidate", "fold", "average_precision").collect()
    scored.unpersist()
    fold_rows.unpersist()
    cv = {}
    for cand_id, _, ap in sorted(results, key=lambda r: r[:2]):
        cv.setdefault(cand_id, []).append(ap)
    rows = []
    for cand in space:
        aps = cv.get(cand["candidate"], [None])
        score = None if any(a is None for a in aps) else sum(aps) / len(aps)
        rows.append((cand["candidate"], cand["learning_rate"], cand["rounds"], cand["leaves"],
                     cand["min_leaf_rows"], cand["l2"], score))
    best = max(rows, key=lambda r: (r[6] is not None, r[6] if r[6] is not None else 0.0, -r[0]))
    table = lab.train.sparkSession.createDataFrame(
        [r + (r[0] == best[0],) for r in rows],
        "candidate int, learning_rate double, rounds int, leaves int, min_leaf_rows int, l2 double, "
        "cv_average_precision double, chosen boolean")
    return table, next(c for c in space if c["candidate"] == best[0])


def candidate_settings(candidate: dict) -> dict:
    return {**{k: candidate[k] for k in ("rounds", "learning_rate", "min_leaf_rows", "l2")},
            "max_depth": md.leaves_to_depth(candidate["leaves"])}


def fit_candidate(train: DataFrame, candidate: dict) -> md.FittedModel:
    """Boosted trees with the settings of a search candidate: all training rows, all of its rounds."""
    return md.fit_boosted_trees(train, name="gradient_boosting_tuned", **candidate_settings(candidate))


def bad_review_model(lab: ModelLab, spark, n_candidates: int = 20) -> DataFrame:
    """Fit the four models on training rows, compare them on test rows, record the runs."""
    started = dt.datetime.now()
    jobs = [
        lambda: md.fit_logistic(lab.train),
        lab.final_model,
        lambda: md.fit_random_forest(lab.train),
        lambda: fit_candidate(lab.train, random_search(lab, n_candidates)[1]),
    ]
    fitted = md.fit_all(jobs, lab.parallelism)
    scores = reduce(DataFrame.unionByName, [
        f.score(lab.test).withColumn("model", F.lit(name)) for f, name in zip(fitted, MODEL_NAMES)])
    scores = lab.warehouse.overwrite(scores, "scores", f"{lab.tag}_models")
    metrics = model_metrics(scores)
    test_rows = lab.test.agg(F.count(F.lit(1))).scalar()
    board = metrics.select("model", test_rows.alias("test_rows"), "roc_auc", "average_precision",
                           "precision", "recall")
    collected = {r["model"]: r for r in board.collect()}
    runs = []
    for f, name in zip(fitted, MODEL_NAMES):
        r = collected[name]
        runs.append((f"bad_review_model/{name}", {"model": name, **f.params},
                     {k: r[k] for k in ("roc_auc", "average_precision", "recall", "precision")}))
    record_runs(spark, lab.warehouse, runs, started)
    return board


def ablation_scores(lab: ModelLab, names: Sequence[str] | None = None) -> DataFrame:
    """Test scores of the final-model settings fitted on each named feature set (all seven by default).

    Scores are stored per set and number of rounds, so a later study fits only what it lacks.
    """
    return lab.boosted_scores("ablation", names or list(feature_sets()), lab.train, lab.test)


def feature_ablation(lab: ModelLab, spark) -> DataFrame:
    """Test metrics of each feature set and its average-precision gain over base; runs are recorded."""
    started = dt.datetime.now()
    sets = feature_sets()
    metrics = model_metrics(ablation_scores(lab)).withColumnRenamed("model", "feature_set")
    sizes = spark.createDataFrame([(k, len(v) + len(CATEGORICAL_FEATURES)) for k, v in sets.items()],
                                  "feature_set string, n_features int")
    base_ap = metrics.where(F.col("feature_set") == "base").select("average_precision").scalar()
    out = metrics.join(sizes, "feature_set").select(
        "feature_set", "n_features", "roc_auc", "average_precision", "recall", "precision",
        (F.col("average_precision") - base_ap).alias("gain_vs_base"))
    rows = out.collect()
    record_runs(spark, lab.warehouse, [
        (f"feature_ablation/{r['feature_set']}",
         {"feature_set": r["feature_set"], "n_features": r["n_features"]},
         {k: r[k] for k in ("roc_auc", "average_precision", "recall", "precision")}) for r in rows], started)
    return spark.createDataFrame(rows, out.schema)


def bootstrap_study(lab: ModelLab, reps: int = 300) -> DataFrame:
    """Paired bootstrap of the gain of seller history and of all features over base."""
    compared = ["plus_seller_history", "all_features"]
    return ev.bootstrap_gain(ablation_scores(lab, ["base", *compared]), "base", compared, reps)


def operating_points(lab: ModelLab, sets=("base", "plus_seller_history", "all_features")) -> DataFrame:
    """Per set: best-F1 threshold on the validation tail, then test precision, recall and F1."""
    roles = validation_tail(lab.train).cache()
    fit_rows = roles.where(F.col("role") == "fit").drop("role", "position")
    val_rows = roles.where(F.col("role") == "validate").drop("role", "position")
    tail, test = md.fit_all([lambda: lab.boosted_scores("tail", sets, fit_rows, val_rows),
                             lambda: ablation_scores(lab, sets)], lab.parallelism)
    roles.unpersist()
    parts = []
    for s in sets:
        threshold = ev.best_f1_threshold(ev.pr_curve(tail.where(F.col("model") == s))).select("threshold").scalar()
        scored = test.where(F.col("model") == s)
        parts.append(ev.threshold_metrics(scored, [threshold]).select(
            F.lit(s).alias("feature_set"), "threshold", "precision", "recall", "f1"))
    return reduce(DataFrame.unionByName, parts)


def retraining_backtest(lab: ModelLab, rounds: int = md.GBT_ROUNDS) -> DataFrame:
    """Average precision per test month of the frozen final model and of one refitted on all rows before that month.

    A month that starts at the cutoff has the same training rows for both, so
    the frozen model stands for either.
    """
    dated = lab.features.where(F.col("date_key").isNotNull()).withColumn("month", F.trunc("date_key", "month"))
    test = dated.where("split = 'test'")
    months = [r.month for r in test.select("month").distinct().orderBy("month").collect()]  # one per calendar month
    cutoff = dt.date.fromisoformat(SPLIT_CUTOFF)

    def retrained(month: dt.date) -> md.FittedModel:
        if month <= cutoff:
            return frozen
        known = lab.features.where(F.col("date_key") < F.lit(month))
        return lab.stored_model(f"retrained_{month}_{rounds}", lambda: md.fit_boosted_trees(known, rounds=rounds))

    frozen = (lab.final_model() if rounds == md.GBT_ROUNDS
              else lab.stored_model(f"frozen_{rounds}", lambda: md.fit_boosted_trees(lab.train, rounds=rounds)))
    fitted = md.fit_all([lambda m=m: retrained(m) for m in months], lab.parallelism)
    keep = ("order_id", "label", "month")
    parts = [frozen.score(test, keep).withColumn("model", F.lit("frozen"))]
    parts += [model.score(test.where(F.col("month") == F.lit(m)), keep).withColumn("model", F.lit("retrained"))
              for m, model in zip(months, fitted)]
    scores = lab.stored_scores(f"retraining_{rounds}", lambda: reduce(DataFrame.unionByName, parts))
    precision = ev.ranking_metrics(scores, ["month", "model"]).groupBy("month").pivot("model", ["frozen", "retrained"]).agg(
        F.first("average_precision"))
    sizes = test.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.avg("label").alias("bad_rate"))
    return sizes.join(precision, "month", "left").select(
        "month", "rows", "bad_rate", F.col("frozen").alias("frozen_average_precision"),
        F.col("retrained").alias("retrained_average_precision"), (F.col("retrained") - F.col("frozen")).alias("gain"))


def permutation_importance(lab: ModelLab, sample: int = PERMUTATION_SAMPLE,
                           repeats: int = PERMUTATION_REPEATS, seed: int = md.SEED, top: int = 15) -> DataFrame:
    """Mean drop in average precision when each raw input column is shuffled among sampled test rows.

    All (column, repeat) permutations are built as one table: each sampled
    row p takes the column value of the row whose hash rank is p, so the
    whole study is scored in a single distributed pass.
    """
    fitted = lab.final_model()
    rows = sample_n(lab.test, sample, "order_id", seed)
    inputs = list(NUMERIC_FEATURES) + list(CATEGORICAL_FEATURES)
    plan = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.lit(r).alias("repeat"))
                               for c in inputs for r in range(repeats)])).alias("p")
    long = rows.select("*", plan).select("*", "p.feature", "p.repeat").drop("p")
    by_key = Window.partitionBy("feature", "repeat")  # each partition holds one sample (bounded)
    long = long.withColumns({
        "pos": F.row_number().over(by_key.orderBy("order_id")),
        "perm": F.row_number().over(by_key.orderBy(F.xxhash64(F.lit(seed), "feature", "repeat", "order_id"),
                                                   "order_id")),
    })
    num_value = F.coalesce(*[F.when(F.col("feature") == c, F.col(c).cast("double")) for c in NUMERIC_FEATURES])
    cat_value = F.coalesce(*[F.when(F.col("feature") == c, F.col(c)) for c in CATEGORICAL_FEATURES])
    donors = long.select("feature", "repeat", F.col("perm").alias("pos"), num_value.alias("d_num"),
                         cat_value.alias("d_cat"))
    permuted = long.join(donors, ["feature", "repeat", "pos"]).withColumns({
        **{c: F.when(F.col("feature") == c, F.col("d_num")).otherwise(F.col(c).cast("double"))
           for c in NUMERIC_FEATURES},
        **{c: F.when(F.col("feature") == c, F.col("d_cat")).otherwise(F.col(c)) for c in CATEGORICAL_FEATURES},
    })
    scored = fitted.score(permuted, keep=("feature", "repeat", "order_id", "label"))
    shuffled = ev.ranking_metrics(scored, ["feature", "repeat"]).select("feature", "repeat", "average_precision")
    baseline = ev.average_precision(fitted.score(rows)).scalar()
    drops = (shuffled.withColumn("drop", baseline - F.col("average_precision"))
             .groupBy("feature").agg(F.avg("drop").alias("importance")))
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))  # 15 rows
    return drops.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "importance").where(
        F.col("rank") <= top)


def score_orders(lab: ModelLab, threshold: float = ev.DEFAULT_THRESHOLD) -> DataFrame:
    """Score test orders with the final model; alert when the score reaches the threshold."""
    scored = lab.test_scores(lab.final_model())
    return scored.withColumn("alert", F.col("score") >= F.lit(threshold))
