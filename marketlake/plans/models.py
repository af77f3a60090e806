"""Bad-review classifiers, each with its own training-only preprocessing.

A ``FittedModel`` bundles the fitted preprocessing and the model, so scoring
any base-feature rows is one lazy transform. Boosted trees that learn from the
same rows (the candidates of a search, the feature sets of an ablation) are
fitted together and share their Spark jobs. Other independent fits are
submitted from a thread pool, as MLlib's own tuners do with ``parallelism``.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans import boosting
from marketlake.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from marketlake.plans.preprocess import Preprocessor, balanced_weights

SEED = 42
# Settings of the final boosted-trees model.
GBT_ROUNDS = 300
GBT_LEARNING_RATE = 0.05
GBT_MIN_LEAF_ROWS = 20
GBT_MAX_DEPTH = 5
FOREST_TREES = 300
MAX_BINS = 255
DEEPEST_TREE = 30  # MLlib grows no deeper tree; the leaf size is the limit that counts
FOREST_MIN_LEAF_ROWS = 20


@dataclass
class FittedModel:
    """Preprocessing plus classifier; ``score`` adds the probability of label 1."""

    name: str
    prep: object
    model: object
    params: dict = field(default_factory=dict)

    def score(self, rows: DataFrame, keep: Sequence[str] = ("order_id", "label")) -> DataFrame:
        out = self.model.transform(self.prep.transform(rows))
        return out.select(*keep, vector_to_array("probability")[1].alias("score"))


class BoostedModel(FittedModel):
    """Preprocessing plus boosted trees."""

    def score(self, rows: DataFrame, keep: Sequence[str] = ("order_id", "label")) -> DataFrame:
        model = self.model

        @F.pandas_udf("double")
        def probability(*columns: pd.Series) -> pd.Series:
            return pd.Series(model.probability([c.to_numpy() for c in columns]))

        coded = self.prep.slot_numbers(rows, keep)
        return coded.select(*keep, probability(*model.coding.columns).alias("score"))


def _prepared(train: DataFrame, numeric, categorical):
    prep = Preprocessor(numeric=tuple(numeric), categorical=tuple(categorical)).fit(train)
    rows = prep.transform(balanced_weights(train))
    return prep, rows.select("features", F.col("label").cast("double").alias("label"), "weight")


def _fit_cached(estimator, rows: DataFrame):
    """Fit on rows kept in memory for the many passes of tree learning, and release them."""
    kept = rows.cache()
    try:
        return estimator.fit(kept)
    finally:
        kept.unpersist()


def fit_logistic(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                 max_iter: int = 1000, c: float = 1.0) -> FittedModel:
    """Class-weighted logistic regression with an L2 penalty of inverse strength ``c``.

    MLlib minimises the weighted mean loss plus regParam/2 |w|^2; with
    balanced weights summing to n, regParam = 1 / (c n) gives the same
    optimum as a summed loss plus |w|^2 / (2c).
    """
    prep, rows = _prepared(train, numeric, categorical)
    n = train.agg(F.count(F.lit(1))).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False)
    return FittedModel("logistic_regression", prep, lr.fit(rows), {"C": c, "max_iter": max_iter})


def fit_boosted_trees(train: DataFrame, numeric=NUMERIC_FEATURES, name: str = "gradient_boosting", **settings) -> FittedModel:
    """Class-weighted gradient-boosted trees (logistic loss); see ``fit_boosted_models`` for the settings."""
    return fit_boosted_models(train, [{"name": name, "numeric": numeric, **settings}])[0]


def fit_boosted_models(train: DataFrame, models: Sequence[dict], categorical=CATEGORICAL_FEATURES) -> list[FittedModel]:
    """Fit several boosted-trees models on the same rows, in shared passes over them.

    Each model is given by its ``name`` and whatever differs from the final
    settings: ``numeric`` columns, ``rounds``, ``learning_rate``,
    ``min_leaf_rows``, ``max_depth`` and ``l2``. All rows and rounds are used.
    """
    final = {"rounds": GBT_ROUNDS, "learning_rate": GBT_LEARNING_RATE, "min_leaf_rows": GBT_MIN_LEAF_ROWS,
             "max_depth": GBT_MAX_DEPTH, "l2": 0.0}
    inputs = [tuple(m.get("numeric", NUMERIC_FEATURES)) for m in models]
    settings = [{k: m.get(k, v) for k, v in final.items()} for m in models]
    numeric = tuple(dict.fromkeys(c for columns in inputs for c in columns))
    prep = Preprocessor(numeric=numeric, categorical=tuple(categorical)).learn(train)
    kept = prep.slot_numbers(balanced_weights(train), ("label", "weight")).cache()
    try:
        fitted = boosting.fit_boosted_trees(
            kept, [f"in_{c}" for c in numeric], {f"in_{c}": len(prep.slot_names_of(c)) for c in categorical},
            [boosting.TreeSettings(**s, inputs=tuple(f"in_{c}" for c in (*columns, *categorical)))
             for s, columns in zip(settings, inputs)], MAX_BINS)
    finally:
        kept.unpersist()
    return [BoostedModel(m["name"], prep, model, s) for m, model, s in zip(models, fitted, settings)]


def fit_random_forest(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                      trees: int = FOREST_TREES, min_leaf_rows: int = FOREST_MIN_LEAF_ROWS,
                      seed: int = SEED) -> FittedModel:
    """Bootstrap forest with square-root feature sampling; trees grow until their leaves are small.

    Rows weigh by class over all training rows, so the classes of each bootstrap sample weigh the same in expectation.
    """
    prep, rows = _prepared(train, numeric, categorical)
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=trees,
                                minInstancesPerNode=min_leaf_rows, featureSubsetStrategy="sqrt",
                                bootstrap=True, subsamplingRate=1.0, maxDepth=DEEPEST_TREE,
                                maxBins=MAX_BINS, seed=seed, cacheNodeIds=True)
    return FittedModel("random_forest", prep, _fit_cached(rf, rows),
                       {"trees": trees, "min_leaf_rows": min_leaf_rows, "seed": seed})


def fit_all(jobs: Sequence[Callable[[], object]], parallelism: int = 8) -> list:
    """Run independent fits concurrently; each is its own set of Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda job: job(), jobs))


def search_space(n: int = 20, seed: int = SEED) -> list[dict]:
    """Seeded random candidates: log-uniform rate and L2, uniform integer rounds, leaves and leaf size."""
    rng = random.Random(seed)

    def log_uniform(lo, hi):
        return math.exp(rng.uniform(math.log(lo), math.log(hi)))

    space = []
    for i in range(n):
        space.append({
            "candidate": i + 1,
            "learning_rate": log_uniform(0.02, 0.2),
            "rounds": rng.randint(200, 799),
            "leaves": rng.randint(15, 63),
            "min_leaf_rows": rng.randint(20, 199),
            "l2": log_uniform(0.001, 10.0),
        })
    return space


def leaves_to_depth(leaves: int) -> int:
    """Depth-wise trees with at most ``leaves`` leaves need depth ceil(log2(leaves)), kept in 4..6."""
    return min(6, max(4, math.ceil(math.log2(leaves))))


def _session():
    """The session of this thread, else the process's default session (fits run in worker threads)."""
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def save_model(fitted: FittedModel, path: str) -> None:
    """Store a fitted model (statistics and boosted trees as JSON, MLlib stages in their own format)."""
    import json

    boosted = isinstance(fitted, BoostedModel)
    if not boosted:
        indexers, ohe = fitted.prep.encoder
        for i, ix in enumerate(indexers):
            ix.write().overwrite().save(f"{path}/indexer_{i}")
        ohe.write().overwrite().save(f"{path}/encoder")
        fitted.model.write().overwrite().save(f"{path}/model")
    meta = {
        "name": fitted.name, "params": fitted.params, "kind": type(fitted.model).__name__,
        "numeric": fitted.prep.numeric, "categorical": fitted.prep.categorical,
        "medians": fitted.prep.medians, "modes": fitted.prep.modes, "means": fitted.prep.means,
        "sds": fitted.prep.sds, "slots": fitted.prep.slots,
        "trees": fitted.model.to_dict() if boosted else None,
    }
    spark = _session()
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/meta")


def load_model(path: str) -> FittedModel:
    """Load a model written by ``save_model``."""
    import json

    from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
    from pyspark.ml.feature import OneHotEncoderModel, StringIndexerModel
    from marketlake.plans.preprocess import FittedPreprocessor

    spark = _session()
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    prep = FittedPreprocessor(meta["numeric"], meta["categorical"], meta["medians"], meta["modes"],
                              meta["means"], meta["sds"], meta["slots"])
    if meta["trees"]:
        return BoostedModel(meta["name"], prep, boosting.BoostedTrees.from_dict(meta["trees"]), meta["params"])
    kinds = {"LogisticRegressionModel": LogisticRegressionModel,
             "RandomForestClassificationModel": RandomForestClassificationModel}
    model = kinds[meta["kind"]].load(f"{path}/model")
    indexers = [StringIndexerModel.load(f"{path}/indexer_{i}") for i in range(len(meta["categorical"]))]
    prep.encoder = (indexers, OneHotEncoderModel.load(f"{path}/encoder"))
    return FittedModel(meta["name"], prep, model, meta["params"])
