"""Model features: per-supplier history and the per-order feature table.

The order table is the grain of the late-delivery model: distinct order rows
left-joined to distinct supplier rows (an order whose supplier id has two
differing supplier rows appears twice).  ``is_late`` is 1 when
``on_time_delivery`` is exactly 'N'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.columns import as_double, equals, is_in, is_late
from procurisk.functions.ranking import exact_median, exact_quantile
from procurisk.session import read_back
from procurisk.sources.schemas import DIM_SUPPLIERS, FACT_PURCHASE_ORDERS
from procurisk.sources.tables import distinct_rows

SCORE_MEANS = (("otd", "otd_score"), ("quality", "quality_score"), ("cost", "cost_score"),
               ("respons", "responsiveness_score"), ("sustain", "sustainability_score"),
               ("composite", "composite_score"))

# The 26 numeric model features, in model order.
NUMERIC_FEATURES = (
    "quantity_ordered", "unit_price_usd", "total_value_usd", "defect_rate_pct",
    "order_value_per_unit", "high_value_order", "tier_num", "is_sole_source_b",
    "lead_time_days", "otd", "quality", "cost", "respons", "sustain", "composite",
    "incidents", "n_disruptions", "disruption_loss", "avg_dis_duration", "n_downstream",
    "n_upstream", "n_critical_edges", "supplier_age", "crit_flag", "unit_cost_usd",
    "bom_components",
)

# Categorical columns expanded into '<column>_<value>' indicators.
ONE_HOT_COLUMNS = ("status", "risk_band", "category", "criticality")

# Columns of an order-table row (order then supplier attributes) hashed for the split key.
SPLIT_KEY_COLUMNS = tuple(FACT_PURCHASE_ORDERS.column_names) + tuple(
    c for c in DIM_SUPPLIERS.column_names if c != "supplier_id")

SUPPLIER_FEATURE_COLUMNS = (
    "otd", "quality", "cost", "respons", "sustain", "composite", "incidents", "n_disruptions",
    "disruption_loss", "avg_dis_duration", "n_downstream", "n_upstream", "n_critical_edges",
)


def network_degrees(network: DataFrame) -> DataFrame:
    """Out-degree, in-degree and critical out-edges per supplier, in one pass over the edges."""
    ends = network.select(F.explode(F.array(
        F.struct(F.col("source_supplier_id").alias("supplier_id"), F.lit(1).alias("out"),
                 F.lit(0).alias("inn"),
                 equals("is_critical_path", "Y").cast("int").alias("crit")),
        F.struct(F.col("target_supplier_id").alias("supplier_id"), F.lit(0).alias("out"),
                 F.lit(1).alias("inn"), F.lit(0).alias("crit")))).alias("e")).select("e.*")
    return (ends.filter(F.col("supplier_id").isNotNull()).groupBy("supplier_id")
            .agg(F.sum("out").alias("n_downstream"), F.sum("inn").alias("n_upstream"),
                 F.sum("crit").alias("n_critical_edges")))


def supplier_history(suppliers: DataFrame, scorecard: DataFrame, disruptions: DataFrame,
                     network: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """Distinct supplier rows with all their attributes plus the model features."""
    sc = (scorecard.dropDuplicates().filter(F.col("supplier_id").isNotNull())
          .groupBy("supplier_id")
          .agg(*[F.try_divide(F.sum(src).cast("double"), F.count(src)).alias(name) for name, src in SCORE_MEANS],
               F.sum("incidents_reported").alias("incidents")))
    dis = (disruptions.dropDuplicates().filter(F.col("supplier_id").isNotNull())
           .groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("n_disruptions"),
                F.sum("financial_loss_usd").alias("disruption_loss"),
                F.avg("duration_days").alias("avg_dis_duration")))
    net = network_degrees(network.dropDuplicates())
    j = (suppliers.dropDuplicates().join(sc, "supplier_id", "left")
         .join(dis, "supplier_id", "left").join(net, "supplier_id", "left"))
    zero_filled = ("incidents", "n_disruptions", "disruption_loss", "avg_dis_duration",
                   "n_downstream", "n_upstream", "n_critical_edges")
    for c in zero_filled:
        j = j.withColumn(c, F.coalesce(as_double(c), F.lit(0.0)))
    digit = F.regexp_extract(F.col("tier"), r"([0-9])", 1)
    return j.withColumns({
        "is_sole_source_b": equals("is_sole_source", "Y").cast("int"),
        "tier_num": F.when(digit != "", digit.cast("double")),
        "supplier_age": (F.lit(as_of_year) - F.col("established_year")).cast("int"),
    })


def supplier_features(suppliers: DataFrame, scorecard: DataFrame, disruptions: DataFrame,
                      network: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """One row per distinct supplier row with its model features."""
    h = supplier_history(suppliers, scorecard, disruptions, network, as_of_year)
    return h.select("supplier_id", *[as_double(c).alias(c) for c in SUPPLIER_FEATURE_COLUMNS],
                    "is_sole_source_b", "tier_num", "supplier_age")


def order_table(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Distinct orders left-joined to distinct supplier rows, with the late label."""
    sup = suppliers.dropDuplicates()
    return (distinct_rows(orders).join(sup, "supplier_id", "left")
            .withColumn("is_late", is_late()))


def order_model_table(orders: DataFrame, suppliers: DataFrame, products: DataFrame,
                      scorecard: DataFrame, disruptions: DataFrame, network: DataFrame,
                      as_of_year: int = 2025) -> DataFrame:
    """Orders with their supplier history and product attributes, before filling."""
    hist = supplier_history(suppliers, scorecard, disruptions, network, as_of_year)
    prod = products.dropDuplicates().select("product_id", "criticality", "unit_cost_usd",
                                            "bom_components")
    return (distinct_rows(orders).join(hist, "supplier_id", "left")
            .join(prod, "product_id", "left")
            .withColumn("is_late", is_late()))


def one_hot_vocabulary(df: DataFrame, columns=ONE_HOT_COLUMNS) -> list[tuple[str, str]]:
    """Sorted (column, value) pairs occurring in the categorical columns.

    Vocabularies are small (category labels, not ids), so they are the one
    thing collected to the driver, to fix the feature layout.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("p")).select("p.*").filter(F.col("v").isNotNull()).distinct()
    pairs = [(r["c"], r["v"]) for r in stacked.collect()]
    return sorted(pairs, key=lambda p: (columns.index(p[0]), p[1]))


def order_feature_table(orders: DataFrame, suppliers: DataFrame, products: DataFrame,
                        scorecard: DataFrame, disruptions: DataFrame, network: DataFrame,
                        as_of_year: int = 2025, vocabulary=None,
                        fill: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready rows: 26 numeric features, a one-hot map and the late label.

    ``fill`` may carry previously fitted values (``p90`` value cut and
    ``lead_median``) so new orders are featurised exactly as the training set;
    ``keep`` names source columns carried through after the label.
    """
    base = order_model_table(orders, suppliers, products, scorecard, disruptions, network, as_of_year)
    if fill is None or vocabulary is None:  # the joined rows are read several times, mostly a column or two
        base = read_back(base, "order-model-table")
    return model_features(base, vocabulary, fill, keep)


def model_features(base: DataFrame, vocabulary=None, fill: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``order_feature_table`` of the joined rows of ``order_model_table``."""
    if fill is None:
        p90 = exact_quantile(base, "total_value_usd", 0.9, "_p90")
        med = exact_median(base, "lead_time_days").withColumnRenamed("lead_time_days", "_lead_med")
        cuts = p90.crossJoin(med)
    else:
        spark = base.sparkSession
        cuts = spark.createDataFrame([(fill.get("p90"), fill.get("lead_median"))],
                                     "_p90 double, _lead_med double")
    base = base.crossJoin(F.broadcast(cuts))
    feats = {
        "quantity_ordered": as_double("quantity_ordered"),
        "unit_price_usd": as_double("unit_price_usd"),
        "total_value_usd": as_double("total_value_usd"),
        "defect_rate_pct": as_double("defect_rate_pct"),
        "order_value_per_unit": as_double("total_value_usd") / (as_double("quantity_ordered") + 1.0),
        "high_value_order": F.when(F.col("total_value_usd") > F.col("_p90"), 1.0).otherwise(0.0),
        "tier_num": as_double("tier_num"),
        "is_sole_source_b": as_double("is_sole_source_b"),
        "lead_time_days": F.coalesce(as_double("lead_time_days"), as_double("_lead_med")),
        **{c: as_double(c) for c in SUPPLIER_FEATURE_COLUMNS},
        "supplier_age": as_double("supplier_age"),
        "crit_flag": F.when(is_in("criticality", ["High", "Critical"]), 1.0).otherwise(0.0),
        "unit_cost_usd": as_double("unit_cost_usd"),
        "bom_components": as_double("bom_components"),
    }
    vocab = vocabulary if vocabulary is not None else one_hot_vocabulary(base)
    if vocab:
        kv = []
        for c, v in vocab:
            kv += [F.lit(f"{c}_{v}"), equals(c, v).cast("int")]
        onehot = F.create_map(*kv)
    else:
        onehot = F.create_map().cast("map<string,int>")
    return base.select("po_id",
                       *[F.coalesce(feats[c], F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
                       onehot.alias("onehot"), "is_late",
                       *[F.col(c).alias(f"src_{c}") for c in keep])
