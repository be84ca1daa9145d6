"""Entry points for the model-based analyses as functions of ``(spark, data_dir)``.

Training is the expensive step, so one trained set (features, split, both
models and the raw scores) is kept per Spark application, data folder and
parameters, and shared by the analyses that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.models.split import stratified_split as split_rows
from procurisk.operators import evaluation, features, scoring
from procurisk.plans import publish, refresh, training
from procurisk.session import scratch_path
from procurisk.sources.tables import Tables, read_table

MODEL_PARAMS = {"n_trees": 300, "max_depth": 14, "anomaly_trees": 200, "seed": 42}

_TRAINED: dict = {}


def trained(spark: SparkSession, data_dir: str, **params):
    p = {**MODEL_PARAMS, **params}
    key = (spark.sparkContext.applicationId, data_dir, tuple(sorted(p.items())))
    if key not in _TRAINED:
        _TRAINED[key] = training.train(Tables(spark, data_dir), **p)
    return _TRAINED[key]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    tbl = features.order_table(t.fact_purchase_orders, t.dim_suppliers)
    out = split_rows(tbl, "is_late", 0.25, 42, key_cols=features.SPLIT_KEY_COLUMNS,
                     tie_cols=("po_id",))
    return out.select("po_id", "is_late", "in_test")


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    return raw.select("po_id", "late_probability", F.col("predicted_late").cast("int"))


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    return raw.select("po_id", "anomaly_score")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, _ = trained(spark, data_dir)
    return model.importances(spark)


def train_and_score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, raw = trained(spark, data_dir)
    out = scratch_path(spark, "train_and_score_orders")
    return training.publish_scores(spark, Tables(spark, data_dir), model, raw, out)


def holdout_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    return training.holdout_threshold_sweep(raw)


def score_new_orders_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, raw = trained(spark, data_dir)
    root = scratch_path(spark, "score_new_orders_weekly")
    training.save_for_refresh(spark, model, raw, f"{root}/models")
    arrivals = read_table(spark, data_dir, "fact_order_arrivals")
    return training.score_arrivals(spark, data_dir, arrivals, f"{root}/models", f"{root}/scored", f"{root}/fact")


def build_report_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model, raw = trained(spark, data_dir)
    out = scratch_path(spark, "build_report_workbook")
    return training.build_report_workbook(spark, data_dir, out, training.risk_scored(raw),
                                          model.importances(spark), training.held_out_metrics(raw))


def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    scored = training.risk_scored(raw)
    sweep = evaluation.threshold_sweep(scored)
    rec = evaluation.alert_recommendation(
        sweep, scored.agg(F.sum("is_late").cast("bigint").alias("n_late")))
    out = scratch_path(spark, "dashboard_payload")
    return publish.write_dashboard(Tables(spark, data_dir), scored, sweep, rec, out)


def tune_alert_threshold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert threshold on the trained model's scores, with the cheapest marked; publishes every alert output."""
    _, _, raw = trained(spark, data_dir)
    out, scored = scratch_path(spark, "tune_alert_threshold"), training.risk_scored(raw)
    held_out = evaluation.roc_auc(raw.filter("in_test"))
    publish.tune_alert_threshold(scored, out, Tables(spark, data_dir), auc=held_out)
    return evaluation.flagged_sweep(evaluation.threshold_sweep(scored))


def training_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    return training.write_run_metrics(Tables(spark, data_dir), raw, scratch_path(spark, "training_run_metrics"))


def weekly_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first load and all weekly files, each a load of its own in the BI fact."""
    _, model, raw = trained(spark, data_dir)
    root = scratch_path(spark, "weekly_refresh_incremental")
    training.save_for_refresh(spark, model, raw, f"{root}/models")
    return refresh.refresh_weekly(spark, data_dir, read_table(spark, data_dir, "fact_order_arrivals"), f"{root}/models", root)


def risk_ranking_from_models(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, raw = trained(spark, data_dir)
    t = Tables(spark, data_dir)
    rows = features.supplier_history(t.dim_suppliers, t.fact_supplier_scorecard,
                                     t.fact_disruptions, t.fact_supplier_network)
    return scoring.supplier_risk_ranking(training.risk_scored(raw), rows)
