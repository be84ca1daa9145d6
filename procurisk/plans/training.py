"""Train the late-delivery and anomaly models, score every order, publish the outputs.

Steps of ``train_and_score_orders``:

1. features of every order-table row (distinct orders x distinct supplier
   rows) with supplier history and product attributes,
2. a seeded 75/25 class-stratified split,
3. scaling, random forest and isolation forest fitted on the training rows,
4. every row scored; anomaly scores normalised and blended into a 0-100
   risk score with four tiers,
5. held-out evaluation, the scored table, top-risk orders, supplier ranking,
   the saved models and a metrics document written under ``out_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.functions.columns import half_even
from procurisk.functions.ranking import exact_median, exact_quantile
from procurisk.models.late_delivery import LateDeliveryModel, expand
from procurisk.models.split import stratified_split
from procurisk.operators import disruptions, evaluation, features, mart, scoring, stats
from procurisk.session import cut_lineage, read_back
from procurisk.sources.tables import Tables, conform_schema, distinct_rows, read_csv_table, write_csv_table, write_json_document

SRC = [f"src_{c}" for c in features.SPLIT_KEY_COLUMNS]


@dataclass
class Prepared:
    expanded: DataFrame          # po_id, is_late, in_test, src_* and _f* feature columns
    vocabulary: list
    fill: dict


def fit_feature_parameters(base: DataFrame) -> tuple[list, dict]:
    """Vocabulary of one-hot values, the value 90th percentile and the lead-time median of joined order rows."""
    vocab = features.one_hot_vocabulary(base)
    p90 = exact_quantile(base, "total_value_usd", 0.9, "p90").first()["p90"]
    med = exact_median(base, "lead_time_days").first()["lead_time_days"]
    return vocab, {"p90": None if p90 is None else float(p90),
                   "lead_median": None if med is None else float(med)}


def prepare(tables: Tables, test: float = 0.25, seed: int = 42,
            vocabulary=None, fill=None) -> Prepared:
    """Features and split of every order row.

    The joined rows are written once and read back for each step, and split
    before their features, which take far more room, are worked out.
    """
    base = read_back(features.order_model_table(
        tables.fact_purchase_orders, tables.dim_suppliers, tables.dim_products,
        tables.fact_supplier_scorecard, tables.fact_disruptions, tables.fact_supplier_network), "order-model-table")
    if vocabulary is None or fill is None:
        vocabulary, fill = fit_feature_parameters(base)
    split = stratified_split(base, "is_late", test, seed, key_cols=features.SPLIT_KEY_COLUMNS, tie_cols=("po_id",))
    feats = features.model_features(split, vocabulary, fill, keep=(*features.SPLIT_KEY_COLUMNS, "in_test"))
    expanded = expand(feats.withColumnRenamed("src_in_test", "in_test"), vocabulary, keep=["po_id", "is_late", "in_test", *SRC])
    return Prepared(read_back(expanded, "training-rows"), vocabulary, fill)


def fit(prepared: Prepared, n_trees: int = 300, max_depth: int = 14, anomaly_trees: int = 200,
        seed: int = 42) -> LateDeliveryModel:
    train = prepared.expanded.filter(~F.col("in_test"))
    return LateDeliveryModel.fit(train, prepared.vocabulary, prepared.fill, n_trees, max_depth,
                                 anomaly_trees, seed, key_cols=["po_id", *SRC])


def score(model: LateDeliveryModel, prepared: Prepared) -> DataFrame:
    """Raw model scores of every prepared row, with the order columns restored."""
    out = model.score(prepared.expanded, keep=["po_id", "is_late", "in_test", *SRC])
    return out.select(*[F.col(f"src_{c}").alias(c) for c in scoring.ORDER_COLUMNS if c != "po_id"],
                      "po_id", "is_late", "in_test", "late_probability", "predicted_late",
                      "anomaly_score")


def risk_scored(raw: DataFrame) -> DataFrame:
    return scoring.risk_score_orders(raw)


def held_out_metrics(raw: DataFrame) -> DataFrame:
    """AUC of both models, average precision and precision/recall/F1 at 0.5 on the test split."""
    test = raw.filter(F.col("in_test"))
    auc = evaluation.roc_auc(test, "late_probability", "anomaly_score")
    ap = evaluation.average_precision(test)
    rep = evaluation.classification_report(test).filter(F.col("label") == "1").select(
        F.col("precision").alias("rf_precision"), F.col("recall").alias("rf_recall"),
        F.col("f1").alias("rf_f1"))
    return auc.select(F.col("auc_late").alias("rf_auc"), F.col("auc_anomaly").alias("iso_auc")) \
        .crossJoin(ap.select(F.col("average_precision").alias("rf_avg_precision"))).crossJoin(rep)


def train(tables: Tables, n_trees: int = 300, max_depth: int = 14, anomaly_trees: int = 200,
          seed: int = 42) -> tuple[Prepared, LateDeliveryModel, DataFrame]:
    """Prepare features, fit both models on the training split and score every row."""
    prepared = prepare(tables, seed=seed)
    model = fit(prepared, n_trees, max_depth, anomaly_trees, seed)
    raw = cut_lineage(score(model, prepared))
    return prepared, model, raw


def write_supplier_ranking(tables: Tables, scored: DataFrame, path: str) -> None:
    """Write all suppliers by falling risk, as files that follow each other in that order."""
    sup_rows = features.supplier_history(tables.dim_suppliers, tables.fact_supplier_scorecard,
                                         tables.fact_disruptions, tables.fact_supplier_network)
    write_csv_table(scoring.supplier_risk_ranking(scored, sup_rows), path)


def publish_scores(spark: SparkSession, tables: Tables, model: LateDeliveryModel, raw: DataFrame,
                   out_dir: str) -> DataFrame:
    """Write scored orders, top-risk orders, supplier ranking, models and metrics."""
    scored = risk_scored(raw)
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored_purchase_orders")
    published = spark.read.parquet(f"{out_dir}/scored_purchase_orders")
    write_csv_table(scoring.top_risk_orders(published, 500).coalesce(1),
                    f"{out_dir}/top_risk_orders")
    write_supplier_ranking(tables, published, f"{out_dir}/supplier_risk_ranking")
    model.save(spark, f"{out_dir}/models")
    metrics = held_out_metrics(raw).crossJoin(
        mart.run_kpis(published, tables.fact_purchase_orders, tables.dim_suppliers,
                      tables.fact_disruptions))
    write_json_document(metrics, f"{out_dir}/metrics")
    return published


def train_and_score_orders(spark: SparkSession, in_dir: str, out_dir: str, n_trees: int = 300,
                           max_depth: int = 14, anomaly_trees: int = 200, seed: int = 42
                           ) -> DataFrame:
    """Train both models, score every order and publish; returns the written scored table."""
    tables = Tables(spark, in_dir)
    _, model, raw = train(tables, n_trees, max_depth, anomaly_trees, seed)
    return publish_scores(spark, tables, model, raw, out_dir)


def holdout_threshold_sweep(raw: DataFrame) -> DataFrame:
    """The 91-threshold cost sweep on held-out test orders only (out-of-sample)."""
    return evaluation.threshold_sweep(raw.filter(F.col("in_test")))


def save_for_refresh(spark: SparkSession, model: LateDeliveryModel, raw: DataFrame, model_dir: str) -> None:
    """Save the models with the anomaly bounds of their first load, so that later weeks stay comparable."""
    low, high = scoring.anomaly_bounds(raw).first()
    model.fill = {**model.fill, "anomaly_min": low, "anomaly_max": high}
    model.save(spark, model_dir)


def written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first load."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _not_in(rows: DataFrame, table: DataFrame | None) -> DataFrame:
    return rows if table is None else rows.join(table.select("order_version").distinct(), "order_version", "left_anti")


def order_version(columns) -> F.Column:
    """A digest of all columns of an order row."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def order_versions(orders: DataFrame) -> DataFrame:
    """Distinct order rows with ``order_version``, a digest of all their columns."""
    return distinct_rows(orders).withColumn("order_version", order_version(orders.columns))


ORDER_TABLE, UNNUMBERED = -(1 << 40), 1 << 40
"""Deliveries before and after all numbered files: the order table, and arrivals without a ``file_no``."""


def delivered_versions(orders: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``order_versions`` of the order table and all arrivals, each with the ``delivery`` that first brought it."""
    columns = orders.columns
    arrived = conform_schema(arrivals, "fact_purchase_orders", keep=("file_no",))
    rows = orders.withColumn("delivery", F.lit(ORDER_TABLE)).unionByName(
        arrived.withColumn("delivery", F.coalesce(F.col("file_no").cast("long"), F.lit(UNNUMBERED))).drop("file_no"))
    first = rows.repartition(*columns).groupBy(*columns).agg(F.min("delivery").alias("delivery"))
    return first.withColumn("order_version", order_version(columns))


def score_versions(model: LateDeliveryModel, tables: Tables, orders: DataFrame,
                   keep: tuple[str, ...] = ("order_version",)) -> DataFrame:
    """Risk-scored rows of ``order_versions``, with everything as fitted in the first load.

    Versions and features are read back from files.  Otherwise the optimizer carries
    their formulas along, and its work doubles with every column that is renamed.
    """
    orders = read_back(orders, "order-versions")
    feats = features.order_feature_table(
        orders, tables.dim_suppliers, tables.dim_products, tables.fact_supplier_scorecard, tables.fact_disruptions,
        tables.fact_supplier_network, vocabulary=model.vocabulary, fill=model.fill,
        keep=(*features.SPLIT_KEY_COLUMNS, *keep))
    carried = ["po_id", "is_late", *SRC, *[f"src_{c}" for c in keep]]
    raw = read_back(model.score(read_back(expand(feats, model.vocabulary, keep=carried), "order-features"), keep=carried), "order-scores")
    raw = raw.select("*", *[F.col(f"src_{c}").alias(c) for c in (*scoring.ORDER_COLUMNS, *keep) if c != "po_id"])
    bounds = orders.sparkSession.createDataFrame([(model.fill["anomaly_min"], model.fill["anomaly_max"])], "_amin double, _amax double")
    return scoring.risk_score_orders(raw, bounds=bounds, keep=keep)


def score_new_orders(spark: SparkSession, in_dir: str, model_dir: str, scored_dir: str,
                     fact_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Weekly refresh: score the orders that came since the last run with the saved models.

    They are looked for in ``orders``, a delivery for instance, or else in the
    order table of ``in_dir``.

    An order row is new if no earlier one equals it in every column, so a
    correction is scored as well; ``order_version`` is the digest that tells.  New
    rows go to the scored table, and from there whatever the BI fact lacks goes to
    the fact, with keys after its largest.  A run after a stop completes both;
    one with nothing new adds nothing.  Returns the fact rows added.
    """
    tables = Tables(spark, in_dir)
    model = LateDeliveryModel.load(spark, model_dir)
    orders = tables.fact_purchase_orders if orders is None else conform_schema(orders, "fact_purchase_orders")
    new = _not_in(order_versions(orders), written(spark, scored_dir))
    score_versions(model, tables, new).write.mode("append").parquet(scored_dir)
    return complete_fact(spark, scored_dir, fact_dir)


def complete_fact(spark: SparkSession, scored_dir: str, fact_dir: str) -> DataFrame:
    """Add the scored rows that the BI fact lacks, with keys after its largest; returns them."""
    fact = written(spark, fact_dir)
    last = 0 if fact is None else fact.agg(F.coalesce(F.max("po_key"), F.lit(0))).first()[0]
    added = mart.scored_fact(_not_in(spark.read.parquet(scored_dir), fact), keep=("order_version",))
    added.withColumn("po_key", F.col("po_key") + last).write.mode("append").parquet(fact_dir)
    return spark.read.parquet(fact_dir).filter(F.col("po_key") > last)


def score_arrivals(spark: SparkSession, in_dir: str, arrivals: DataFrame, model_dir: str, scored_dir: str,
                   fact_dir: str) -> DataFrame:
    """Weekly refreshes for the order table and then for each file of ``arrivals`` by its ``file_no``; returns the whole fact.

    All new orders are scored in one pass and then added delivery by delivery.
    """
    tables, model = Tables(spark, in_dir), LateDeliveryModel.load(spark, model_dir)
    new = _not_in(delivered_versions(tables.fact_purchase_orders, arrivals), written(spark, scored_dir))
    scored = read_back(score_versions(model, tables, new, keep=("order_version", "delivery")), "scored-deliveries")
    for delivery in sorted({ORDER_TABLE, *[row.delivery for row in scored.select("delivery").distinct().collect()]}):
        scored.filter(F.col("delivery") == delivery).drop("delivery").write.mode("append").parquet(scored_dir)
        complete_fact(spark, scored_dir, fact_dir)
    return spark.read.parquet(fact_dir)


def run_metrics(tables: Tables, raw: DataFrame) -> DataFrame:
    """One row: table sizes, lateness, held-out quality of both models and orders at high risk."""
    kpis = mart.run_kpis(risk_scored(raw), tables.fact_purchase_orders, tables.dim_suppliers, tables.fact_disruptions)
    held_out = held_out_metrics(raw).withColumnRenamed("rf_avg_precision", "rf_ap")
    quality = [half_even(c, 4).alias(c) for c in ("iso_auc", "rf_auc", "rf_ap", "rf_precision", "rf_recall", "rf_f1")]
    at_risk = ["high_risk_pos", "critical_pos"]
    return kpis.crossJoin(held_out).select(*[c for c in kpis.columns if c not in at_risk], *quality, *at_risk)


def metric_rows(row: DataFrame) -> DataFrame:
    """The columns of a single row as (metric, value) rows."""
    return row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                          for c in row.columns])).alias("r")).select("r.*")


def write_run_metrics(tables: Tables, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the run metrics as a document and as the KPI sheet of the report workbook; returns the document's row."""
    metrics = run_metrics(tables, raw)
    write_json_document(metrics, f"{out_dir}/metrics")
    metrics = metrics.sparkSession.read.schema(metrics.schema).json(f"{out_dir}/metrics")
    write_csv_table(metric_rows(metrics).coalesce(1), f"{out_dir}/kpi_summary")
    return metrics


def build_report_workbook(spark: SparkSession, in_dir: str, out_dir: str, scored: DataFrame,
                          importance: DataFrame, metrics: DataFrame) -> DataFrame:
    """Write the six report sheets as CSV tables; returns (sheet, rows).

    The KPI sheet ends with ``metrics``, one row of held-out model metrics.
    """
    tables = Tables(spark, in_dir)
    order_tbl = features.order_table(tables.fact_purchase_orders, tables.dim_suppliers)
    sup_rows = features.supplier_history(tables.dim_suppliers, tables.fact_supplier_scorecard,
                                         tables.fact_disruptions, tables.fact_supplier_network)
    kpis = mart.run_kpis(scored, tables.fact_purchase_orders, tables.dim_suppliers,
                         tables.fact_disruptions).crossJoin(F.broadcast(metrics))
    sheets = {
        "kpi_summary": metric_rows(kpis),
        "late_by_category": stats.late_rate_by_category(order_tbl),
        "disruption_by_type": disruptions.disruption_loss_by_type(tables.fact_disruptions),
        "top_risk_suppliers": scoring.supplier_risk_ranking(scored, sup_rows, 40),
        "top_risk_orders": scoring.top_risk_orders(scored, 200),
        "feature_importance": importance,
    }
    out = None
    for name, df in sheets.items():
        write_csv_table(df.coalesce(1), f"{out_dir}/{name}")
        n = read_csv_table(spark, f"{out_dir}/{name}").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sheet"), "rows")
        out = n if out is None else out.unionByName(n)
    return out
