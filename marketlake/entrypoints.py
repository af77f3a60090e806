"""Ready-to-run reports: each function takes a session and the folder of landing tables.

Every function returns a DataFrame (lazy unless the job must write or
enforce something). Jobs that write tables keep them under the session's
shared folder (``spark.checkpoint.dir``), in a store named after the source
folder, so reruns on the same sources replace the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import (
    builds,
    complaints,
    drift,
    evaluation,
    experiments,
    features,
    increments,
    ingest,
    insights,
    kpis,
    models,
    preprocess,
    quality,
    reconcile,
    settlement,
    unreadable,
    versions,
)
from marketlake.plans import sales_cube as cube
from marketlake.plans.layers import Marketplace
from marketlake.plans.refresh import sources_fingerprint
from marketlake.session import work_dir
from marketlake.sources.landing import read_all_landing, read_landing
from marketlake.sources.warehouse import Warehouse


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """The table store used for one landing folder, at the version of its files."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return Warehouse(spark, work_dir(spark, f"warehouse-{tag}"), sources_fingerprint(spark, source_dir))


def _stage_layer(spark: SparkSession, source_dir: str):
    """Store and fetch derived tables under a fingerprint of the landing files.

    Reports build on stored layers instead of re-deriving them from the raw
    landings in every plan; new or changed landing files give a new
    fingerprint, so stored tables are never stale.
    """
    wh = warehouse_for(spark, source_dir)
    layer = f"layers/{sources_fingerprint(spark, source_dir)}"

    def stage(name: str, build) -> DataFrame:
        if wh.exists(layer, name):
            return wh.read(layer, name)
        return wh.overwrite(build(), layer, name)

    return stage


def marketplace(spark: SparkSession, source_dir: str) -> Marketplace:
    """The clean layer and star schema of these landings, stored once and then reused."""
    return Marketplace.from_landing(spark, source_dir, stage=_stage_layer(spark, source_dir))


# ---- raw, clean and star layers -------------------------------------------------------------

def ingest_raw_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_raw_layer(spark, source_dir, warehouse_for(spark, source_dir))


def build_clean_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    raw = ingest.land_raw_tables(spark, source_dir, wh)
    return builds.build_clean_layer(spark, raw, wh)


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    raw = ingest.land_raw_tables(spark, source_dir, wh)
    builds.build_clean_layer(spark, raw, wh).collect()
    return builds.build_star_schema(spark, builds.read_clean(spark, wh), wh)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the checks, append them to the check history, raise if any failed."""
    m = marketplace(spark, source_dir)
    return quality.run_gate(spark, quality.marketplace_checks(m), warehouse_for(spark, source_dir))


def gate_findings(spark, source_dir):
    """The order lines and orders to mend before the gate's reference and money checks can pass."""
    return quality.gate_findings(marketplace(spark, source_dir))


def check_history(spark, source_dir):
    """All recorded results of the quality gate, after one run if there are none yet."""
    wh = warehouse_for(spark, source_dir)
    if not wh.exists(quality.HISTORY_LAYER, quality.HISTORY_TABLE):
        try:
            quality_gate(spark, source_dir)
        except quality.QualityGateError:
            pass  # a failed run is history too
    return wh.read(quality.HISTORY_LAYER, quality.HISTORY_TABLE)


def clean_orders(spark, source_dir):
    return marketplace(spark, source_dir).clean_orders


def clean_buyers(spark, source_dir):
    return marketplace(spark, source_dir).clean_buyers


def clean_merchants(spark, source_dir):
    return marketplace(spark, source_dir).clean_merchants


def clean_order_lines(spark, source_dir):
    return marketplace(spark, source_dir).clean_order_lines


def clean_payments(spark, source_dir):
    return marketplace(spark, source_dir).clean_payments


def clean_reviews(spark, source_dir):
    return marketplace(spark, source_dir).clean_reviews


def clean_products(spark, source_dir):
    return marketplace(spark, source_dir).clean_products


def geo_centroids(spark, source_dir):
    return marketplace(spark, source_dir).geo_centroids


def dim_date(spark, source_dir):
    return marketplace(spark, source_dir).dim_date


def dim_customer(spark, source_dir):
    return marketplace(spark, source_dir).dim_customer


def dim_seller(spark, source_dir):
    return marketplace(spark, source_dir).dim_seller


def dim_product(spark, source_dir):
    return marketplace(spark, source_dir).dim_product


def fact_sales(spark, source_dir):
    return marketplace(spark, source_dir).fact_sales


def fact_orders(spark, source_dir):
    return marketplace(spark, source_dir).fact_orders


def fact_payments(spark, source_dir):
    return marketplace(spark, source_dir).fact_payments


def kpi_monthly(spark, source_dir):
    return marketplace(spark, source_dir).kpi_monthly


def kpi_sellers(spark, source_dir):
    return marketplace(spark, source_dir).kpi_sellers


def kpi_headline(spark, source_dir):
    return kpis.kpi_headline(marketplace(spark, source_dir).fact_orders)


def payment_mix(spark, source_dir):
    return kpis.payment_mix(marketplace(spark, source_dir).fact_payments)


def delivery_by_state(spark, source_dir):
    m = marketplace(spark, source_dir)
    return kpis.delivery_by_state(m.fact_orders, m.dim_customer)


def review_by_delay(spark, source_dir):
    return kpis.review_by_delay(marketplace(spark, source_dir).fact_orders)


def control_totals(spark, source_dir):
    m = marketplace(spark, source_dir)
    return reconcile.control_totals(m.fact_sales, m.fact_orders, m.fact_payments)


def payment_gap(spark, source_dir):
    return reconcile.payment_gap(marketplace(spark, source_dir).fact_orders)


def overpayment_installments(spark, source_dir):
    return reconcile.overpayment_installments(marketplace(spark, source_dir).fact_orders)


def payment_bridge(spark, source_dir):
    m = marketplace(spark, source_dir)
    return reconcile.payment_bridge(m.fact_orders, m.fact_payments)


def order_versions(spark, source_dir):
    """Every changed version of every order, with the period in which it was the known one."""
    return versions.order_versions(read_landing(spark, source_dir, "shop_orders"))


def seller_settlement(spark, source_dir):
    """What each seller is due per month, what was paid, and the open balance."""
    m = marketplace(spark, source_dir)
    return settlement.seller_settlement(m.clean_order_lines, m.clean_orders, read_landing(spark, source_dir, "seller_terms"),
                                        read_landing(spark, source_dir, "seller_payouts"))


def itemless_by_status(spark, source_dir):
    return reconcile.itemless_by_status(marketplace(spark, source_dir).fact_orders)


def check_star_keys(spark, source_dir):
    m = marketplace(spark, source_dir)
    tables = {n: m.table(n) for n in ("dim_customer", "dim_seller", "dim_product", "dim_date",
                                      "fact_sales", "fact_orders")}
    return quality.check_star_keys(tables)


# ---- insight datasets -------------------------------------------------------------------------

def daily_orders(spark, source_dir):
    return insights.daily_orders(marketplace(spark, source_dir).fact_orders)


def peak_day(spark, source_dir):
    return insights.peak_day(daily_orders(spark, source_dir))


def weekday_hour_grid(spark, source_dir):
    return insights.weekday_hour_grid(marketplace(spark, source_dir).clean_orders)


def purchase_slot_summary(spark, source_dir):
    return insights.purchase_slot_summary(weekday_hour_grid(spark, source_dir))


def delivery_hexbin_map(spark, source_dir):
    m = marketplace(spark, source_dir)
    return insights.delivery_hexbin_map(m.fact_orders, m.dim_customer)


def score_distribution_by_delay(spark, source_dir):
    return insights.score_distribution_by_delay(marketplace(spark, source_dir).fact_orders)


def bad_review_contrast(spark, source_dir):
    return insights.bad_review_contrast(marketplace(spark, source_dir).fact_orders)


def seller_pareto(spark, source_dir):
    return insights.seller_pareto(marketplace(spark, source_dir).kpi_sellers)


def pareto_landmarks(spark, source_dir):
    return insights.pareto_landmarks(seller_pareto(spark, source_dir))


def category_quality(spark, source_dir):
    m = marketplace(spark, source_dir)
    return insights.category_quality(m.fact_sales, m.dim_product, m.fact_orders)


def category_summary(spark, source_dir):
    return insights.category_summary(category_quality(spark, source_dir))


def sales_cube(spark, source_dir):
    """Dashboard figures per month, state and category with all subtotals."""
    m = marketplace(spark, source_dir)
    return cube.sales_cube(m.fact_sales, m.fact_orders, m.dim_customer, m.dim_product)


def customer_cohorts(spark, source_dir):
    """Whether buyers come back, by the month of their first order."""
    return cube.customer_cohorts(marketplace(spark, source_dir).fact_orders)


def unreadable_values(spark, source_dir):
    """The source values that cleaning cannot use, and since when they arrive."""
    return unreadable.unreadable_values(read_all_landing(spark, source_dir))


def complaint_terms(spark, source_dir):
    """Words of complaints about orders with several items, against those with one."""
    m = marketplace(spark, source_dir)
    return complaints.complaint_terms(m.clean_reviews, m.fact_orders)


def insight_datasets(spark, source_dir):
    """Build the six chart datasets and report each one's row count."""
    m = marketplace(spark, source_dir)
    return insights.build_insight_datasets(m, warehouse_for(spark, source_dir))


# ---- features ---------------------------------------------------------------------------------

def feature_set(spark: SparkSession, source_dir: str) -> features.FeatureSet:
    """Feature tables of these landings; the shared ones are stored once and reused."""
    m = marketplace(spark, source_dir)
    stage = _stage_layer(spark, source_dir)
    shared = {"base", "main", "timeline", "extended"}
    return features.FeatureSet(m, m.raw["shop_orders"],
                               stage=lambda name, build: stage(f"features_{name}", build) if name in shared
                               else build())


def main_item(spark, source_dir):
    return feature_set(spark, source_dir).main


def base_features(spark, source_dir):
    """Base feature rows, written to the feature store and read back."""
    fs = feature_set(spark, source_dir)
    wh = warehouse_for(spark, source_dir)
    return wh.overwrite(fs.base, "features", "base_features")


def order_timeline(spark, source_dir):
    return feature_set(spark, source_dir).timeline


def training_priors(spark, source_dir):
    return feature_set(spark, source_dir).priors


def seller_history(spark, source_dir):
    return feature_set(spark, source_dir).history


def seller_tenure(spark, source_dir):
    return feature_set(spark, source_dir).tenure


def seller_shipped_late(spark, source_dir):
    return feature_set(spark, source_dir).shipped_late


def regional_late_rate(spark, source_dir):
    return feature_set(spark, source_dir).regional


def purchase_calendar(spark, source_dir):
    return feature_set(spark, source_dir).calendar


def product_attributes(spark, source_dir):
    return feature_set(spark, source_dir).product


def extended_features(spark, source_dir):
    """Extended feature rows, written to the feature store and read back."""
    fs = feature_set(spark, source_dir)
    wh = warehouse_for(spark, source_dir)
    return wh.overwrite(fs.extended, "features", "extended_features")


def check_feature_grain(spark, source_dir):
    fs = feature_set(spark, source_dir)
    return features.check_feature_grain(fs.base, fs.extended)


def profile_features(spark, source_dir):
    return features.profile_features(feature_set(spark, source_dir).extended)


def check_no_leakage(spark, source_dir):
    fs = feature_set(spark, source_dir)
    return features.check_no_leakage(fs.extended, fs.m.clean_order_lines, fs.m.clean_reviews, fs.m.clean_orders)


def feature_drift(spark, source_dir):
    """How far each model input has moved from the training period, month by month."""
    return drift.feature_drift(feature_set(spark, source_dir).base)


def label_rate_by_distance(spark, source_dir):
    return insights.label_rate_by_distance(feature_set(spark, source_dir).base)


def label_rate_by_feature(spark, source_dir):
    return insights.label_rate_by_feature(feature_set(spark, source_dir).extended)


# ---- models and evaluation -------------------------------------------------------------------

def model_lab(spark: SparkSession, source_dir: str, extended: bool = False) -> experiments.ModelLab:
    """A lab over the stored base (or extended) feature table of these sources."""
    wh = warehouse_for(spark, source_dir)
    name = "extended_features" if extended else "base_features"
    if wh.exists("features", name):
        table = wh.read("features", name)
    else:
        table = extended_features(spark, source_dir) if extended else base_features(spark, source_dir)
    return experiments.ModelLab(table, wh, tag="extended" if extended else "base")


def _formula_scored(rows: DataFrame) -> DataFrame:
    """Scored rows whose score is the delivery delay itself (a model-free reference score)."""
    return rows.select("order_id", "label", F.col("delivery_delay_days").cast("double").alias("score"))


def temporal_split(spark, source_dir):
    return model_lab(spark, source_dir).features.select("order_id", "split")


def validation_tail(spark, source_dir):
    return preprocess.validation_tail(model_lab(spark, source_dir).train).select("order_id", "position", "role")


def expanding_folds(spark, source_dir):
    return preprocess.expanding_folds(model_lab(spark, source_dir).train).select("fold", "order_id", "role")


def _fitted_prep(lab):
    return preprocess.Preprocessor().fit(lab.train)


def impute_features(spark, source_dir):
    lab = model_lab(spark, source_dir)
    prep = _fitted_prep(lab)
    cols = list(features.NUMERIC_FEATURES) + list(features.CATEGORICAL_FEATURES)
    return prep.impute(lab.features).select("order_id", *cols)


def standardize_features(spark, source_dir):
    lab = model_lab(spark, source_dir)
    prep = _fitted_prep(lab)
    return prep.standardize(prep.impute(lab.features)).select("order_id", *features.NUMERIC_FEATURES)


def one_hot_categories(spark, source_dir):
    lab = model_lab(spark, source_dir)
    prep = _fitted_prep(lab)
    slots = prep.slot_columns(prep.impute(lab.features))
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"slot_{c}").alias("slot"))
                        for c in features.CATEGORICAL_FEATURES])
    return slots.select("order_id", F.inline(entries))


def balanced_weights(spark, source_dir):
    return preprocess.balanced_weights(model_lab(spark, source_dir).train).select("order_id", "label", "weight")


def fit_logistic(spark, source_dir):
    lab = model_lab(spark, source_dir)
    return lab.test_scores(lab.stored_model("logistic_regression", lambda: models.fit_logistic(lab.train)))


def fit_boosted_trees(spark, source_dir):
    lab = model_lab(spark, source_dir)
    return lab.test_scores(lab.final_model())


def fit_random_forest(spark, source_dir):
    lab = model_lab(spark, source_dir)
    return lab.test_scores(lab.stored_model("random_forest", lambda: models.fit_random_forest(lab.train)))


def random_search(spark, source_dir):
    """The candidates with their scores; the chosen one is fitted anew on all training rows and stored."""
    lab = model_lab(spark, source_dir)
    table, best = experiments.random_search(lab)
    lab.stored_model("gradient_boosting_tuned", lambda: experiments.fit_candidate(lab.train, best))
    return table


def score_orders(spark, source_dir):
    return experiments.score_orders(model_lab(spark, source_dir))


def roc_auc(spark, source_dir):
    return evaluation.roc_auc(_formula_scored(model_lab(spark, source_dir).test))


def average_precision(spark, source_dir):
    return evaluation.average_precision(_formula_scored(model_lab(spark, source_dir).test))


def pr_curve(spark, source_dir):
    lab = model_lab(spark, source_dir)
    tail = preprocess.validation_tail(lab.train).where(F.col("role") == "validate")
    return evaluation.pr_curve(_formula_scored(tail))


def best_f1_threshold(spark, source_dir):
    return evaluation.best_f1_threshold(pr_curve(spark, source_dir))


def threshold_metrics(spark, source_dir):
    lab = model_lab(spark, source_dir)
    chosen = best_f1_threshold(spark, source_dir).select("threshold").scalar()
    return evaluation.threshold_metrics(_formula_scored(lab.test), [evaluation.DEFAULT_THRESHOLD, chosen])


def confusion_matrix(spark, source_dir):
    lab = model_lab(spark, source_dir)
    chosen = best_f1_threshold(spark, source_dir).select("threshold").scalar()
    return evaluation.confusion_matrix(_formula_scored(lab.test), [evaluation.DEFAULT_THRESHOLD, chosen])


def bad_review_model(spark, source_dir):
    return experiments.bad_review_model(model_lab(spark, source_dir), spark)


def compare_models(spark, source_dir):
    lab = model_lab(spark, source_dir)
    if not lab.warehouse.exists("scores", "base_models"):
        experiments.bad_review_model(lab, spark).collect()
    return experiments.compare_models(lab.warehouse.read("scores", "base_models"))


def retraining_backtest(spark, source_dir):
    """Whether monthly retraining of the final model would have paid off."""
    return experiments.retraining_backtest(model_lab(spark, source_dir))


def permutation_importance(spark, source_dir):
    return experiments.permutation_importance(model_lab(spark, source_dir))


def feature_ablation(spark, source_dir):
    return experiments.feature_ablation(model_lab(spark, source_dir, extended=True), spark)


def bootstrap_gain(spark, source_dir):
    return experiments.bootstrap_study(model_lab(spark, source_dir, extended=True))


def operating_points(spark, source_dir):
    return experiments.operating_points(model_lab(spark, source_dir, extended=True))


def run_history(spark, source_dir):
    """The run history, after making sure both modelling jobs have recorded their runs."""
    wh = warehouse_for(spark, source_dir)
    history = experiments.read_run_history(spark, wh)
    names = {r[0] for r in history.select("run_name").distinct().collect()}
    if not any(n.startswith("bad_review_model/") for n in names):
        bad_review_model(spark, source_dir).collect()
    if not any(n.startswith("feature_ablation/") for n in names):
        feature_ablation(spark, source_dir).collect()
    return experiments.read_run_history(spark, wh)


def feature_ablation_study(spark, source_dir):
    """Extended features with grain and leakage guards, ablation, bootstrap and operating points."""
    fs = feature_set(spark, source_dir)
    wh = warehouse_for(spark, source_dir)
    base = wh.overwrite(fs.base, "features", "base_features")
    fs.use("base", base)
    extended = wh.overwrite(fs.extended, "features", "extended_features")
    grain = features.check_feature_grain(base, extended).first()
    if not grain["passed"]:
        raise RuntimeError(f"feature grain changed: {grain.asDict()}")
    leak = features.check_no_leakage(extended, fs.m.clean_order_lines, fs.m.clean_reviews,
                                     fs.m.clean_orders).first()
    if leak["violations"]:
        raise RuntimeError(f"history leaks future reviews: {leak.asDict()}")
    lab = experiments.ModelLab(extended, wh, tag="extended")
    ablation = experiments.feature_ablation(lab, spark)
    gains = experiments.bootstrap_study(lab).withColumnRenamed("candidate", "feature_set")
    points = experiments.operating_points(lab).withColumnRenamed("precision", "op_precision").withColumnRenamed(
        "recall", "op_recall")
    return (ablation.join(gains.select("feature_set", "mean_gain", "lower", "upper", "robust"), "feature_set", "left")
            .join(points, "feature_set", "left"))


# ---- streaming and the scheduled refresh -------------------------------------------------------

def stream_raw_orders(spark, source_dir):
    """Stream the order landings into the raw orders table (restartable, exactly once)."""
    from marketlake.streaming import stream_raw_orders as run_stream

    wh = warehouse_for(spark, source_dir)
    # a pattern for files and for folders of part files
    return run_stream(spark, f"{source_dir}/shop_orders*.parquet", wh.path("raw_stream", "shop_orders"),
                      wh.path("_checkpoints", "raw_orders"))


def refresh_increments(spark, source_dir):
    """Bring the order fact up to date from newly landed rows and report what each month changed."""
    return increments.refresh_increments(warehouse_for(spark, source_dir), read_all_landing(spark, source_dir))


def refresh_marketplace(spark, source_dir):
    """Ingest, clean, star schema and gate; models and insights only after a passed gate."""
    from marketlake.plans import refresh

    wh = warehouse_for(spark, source_dir)

    def clean():
        raw = ingest.read_raw(wh)
        return builds.build_clean_layer(spark, raw, wh)

    def star():
        return builds.build_star_schema(spark, builds.read_clean(spark, wh), wh)

    def gate():
        m = builds.read_star(spark, wh)
        return quality.run_gate(spark, quality.marketplace_checks(m), wh)

    def models_job():
        m = builds.read_star(spark, wh)
        fs = features.FeatureSet(m, ingest.read_raw(wh)["shop_orders"])
        base = wh.overwrite(fs.base, "features", "base_features")
        return experiments.bad_review_model(experiments.ModelLab(base, wh), spark)

    def insights_job():
        return insights.build_insight_datasets(builds.read_star(spark, wh), wh)

    tasks = [
        ("ingest_raw_layer", lambda: ingest.ingest_raw_layer(spark, source_dir, wh)),
        ("build_clean_layer", clean),
        ("build_star_schema", star),
        ("quality_gate", gate),
        ("bad_review_model", models_job),
        ("feature_ablation_study", lambda: feature_ablation_study(spark, source_dir)),
        ("insight_datasets", insights_job),
    ]
    return refresh.run_tasks(spark, tasks, wh, refresh.sources_fingerprint(spark, source_dir))
