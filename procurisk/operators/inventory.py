"""Inventory exposure: shortages, replenishment, stock positions and KPIs.

``dim_plants`` is a fixed list of plants that does not grow with the data,
so it is broadcast explicitly; products and suppliers grow and are left to
the planner's size checks and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.columns import (below_reorder, count_if, equals, half_even, half_up,
                                         is_in, mean, millions, pct, where_equals)
from procurisk.functions.ranking import exact_median, group_sizes, ntile_from_index, row_index

REPLENISH_CRITICAL = "CRITICAL — below safety stock"
REPLENISH_WARNING = "WARNING — below reorder point"


def _with_plants(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    return inventory.join(F.broadcast(plants.drop("fiscal_year")), "plant_id", "inner")


def inventory_lines(inventory: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Inventory rows inner-joined to their plant and to every product row."""
    plant_cols = plants.select("plant_id", "plant_name", F.col("continent"),
                               F.col("country_name"))
    prod_cols = products.select("product_id", "product_name", "product_category", "criticality")
    return (inventory.join(F.broadcast(plant_cols), "plant_id", "inner")
            .join(prod_cols, "product_id", "inner"))


def shortage_by_criticality(inventory: DataFrame, plants: DataFrame,
                            products: DataFrame) -> DataFrame:
    g = (inventory_lines(inventory, plants, products)
         .groupBy("plant_name", "continent", "product_category", "criticality")
         .agg(count_if(equals("is_shortage_risk", "Y")).alias("shortage_items"),
              F.count(F.lit(1)).alias("total_items"),
              mean("days_of_stock").alias("_dos"),
              F.min("days_of_stock").alias("min_days_of_stock")))
    return g.select("plant_name", "continent", "product_category", "criticality",
                    "shortage_items", "total_items",
                    half_up(pct(F.col("shortage_items"), F.col("total_items")), 1)
                    .alias("shortage_pct"),
                    half_up("_dos", 1).alias("avg_days_of_stock"), "min_days_of_stock")


def replenishment_list(inventory: DataFrame, plants: DataFrame, products: DataFrame,
                       orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Lines below reorder point with every supplier order that delivered the product.

    Each line is repeated once per Delivered order of its product at any plant
    (and per supplier row of that order).  The delivered orders are reduced to
    (product, po_id, supplier) before the join, and only products that have a
    line below reorder point take part.
    """
    lines = inventory_lines(inventory, plants, products).filter(below_reorder())
    delivered = (orders.filter(where_equals("status", "Delivered"))
                 .select("product_id", "po_id", "supplier_id")
                 .join(lines.select("product_id").distinct(), "product_id", "left_semi"))
    sup = suppliers.select("supplier_id", "supplier_name", "lead_time_days")
    deliveries = delivered.join(sup, "supplier_id", "left").drop("supplier_id")
    j = lines.join(deliveries, "product_id", "left")
    status = F.when(F.col("current_stock") < F.col("safety_stock"), REPLENISH_CRITICAL) \
        .otherwise(REPLENISH_WARNING)
    return j.select(
        "inventory_id", "plant_name", "product_name", "criticality", "current_stock",
        "reorder_point", "safety_stock",
        (F.col("current_stock") - F.col("safety_stock")).alias("buffer_above_safety"),
        "days_of_stock", "po_id", "supplier_name", "lead_time_days",
        status.alias("replenishment_status"))


def replenishment_suppliers_distinct(inventory: DataFrame, orders: DataFrame,
                                     suppliers: DataFrame) -> DataFrame:
    """Each line below reorder point with the distinct suppliers that delivered its product."""
    lines = inventory.dropDuplicates().filter(below_reorder()).select(
        "inventory_id", "plant_id", "product_id", "current_stock", "reorder_point")
    per_supplier = (orders.filter(where_equals("status", "Delivered")
                                  & F.col("supplier_id").isNotNull())
                    .join(lines.select("product_id").distinct(), "product_id", "left_semi")
                    .dropDuplicates()
                    .groupBy("product_id", "supplier_id")
                    .agg(F.count(F.lit(1)).alias("deliveries")))
    sup = suppliers.groupBy("supplier_id").agg(
        F.max(equals("is_sole_source", "Y").cast("int")).alias("_sole"),
        F.min("lead_time_days").alias("lead_time_days"))
    per_supplier = per_supplier.join(sup, "supplier_id", "left")
    j = lines.join(per_supplier, "product_id", "left")
    sole = F.when(F.col("_sole").isNull(), F.lit(None).cast("string")) \
        .when(F.col("_sole") == 1, "Y").otherwise("N")
    return j.select("inventory_id", "plant_id", "product_id", "current_stock", "reorder_point",
                    "supplier_id", "deliveries", sole.alias("is_sole_source"), "lead_time_days")


def stock_quartiles(inventory: DataFrame) -> DataFrame:
    """Quartile and percent rank of days of stock within each plant.

    A plant can hold a large share of all lines, so the numbering within a
    plant is spread over many tasks (see ``procurisk.functions.ranking``).
    """
    base = inventory.select("inventory_id", "plant_id", "product_id", "days_of_stock")
    order = [F.col("days_of_stock").asc_nulls_last(), F.col("inventory_id").asc_nulls_last()]
    idx = group_sizes(row_index(base, order, ["plant_id"], "_i"), ["plant_id"], "_n")
    # Rank by days of stock alone: ties (NULLs included) share the lowest number.
    firsts = idx.groupBy("plant_id", "days_of_stock").agg(F.min("_i").alias("_rank")).select(
        F.col("plant_id").alias("_rp"), F.col("days_of_stock").alias("_rd"), "_rank")
    out = idx.join(firsts, idx["plant_id"].eqNullSafe(firsts["_rp"])
                   & idx["days_of_stock"].eqNullSafe(firsts["_rd"]), "inner")
    pr = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(
        (F.col("_rank") - 1).cast("double") / (F.col("_n") - 1).cast("double"))
    return out.select("inventory_id", "plant_id", "product_id", "days_of_stock",
                      ntile_from_index(F.col("_i"), F.col("_n"), 4).alias("stock_quartile"),
                      pr.alias("pct_rank"))


def inventory_bottlenecks(inventory: DataFrame, plants: DataFrame, products: DataFrame,
                          k: int = 25) -> DataFrame:
    lines = inventory_lines(inventory, plants, products).filter(
        below_reorder() | equals("is_shortage_risk", "Y"))
    out = lines.select("inventory_id", "plant_name", "product_name", "criticality",
                       "current_stock", "reorder_point", "safety_stock", "days_of_stock",
                       "is_shortage_risk",
                       (F.col("current_stock") - F.col("reorder_point")).alias("stock_vs_reorder"))
    return out.orderBy(F.col("days_of_stock").asc_nulls_last(),
                       F.col("inventory_id").asc_nulls_last()).limit(k)


def plant_inventory_health(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    g = (_with_plants(inventory, plants)
         .groupBy("plant_name", "country_name")
         .agg(F.count(F.lit(1)).alias("sku_lines"),
              count_if(equals("is_shortage_risk", "Y")).alias("shortage_skus"),
              count_if(below_reorder()).alias("below_reorder"),
              mean("days_of_stock").alias("_dos")))
    return g.select("plant_name", "country_name", "sku_lines", "shortage_skus", "below_reorder",
                    half_up("_dos", 1).alias("avg_days_of_stock")
                    ).orderBy(F.col("shortage_skus").desc(), "plant_name")


def plant_bottleneck_counts(inventory: DataFrame, plants: DataFrame) -> DataFrame:
    return (_with_plants(inventory, plants)
            .groupBy("plant_name")
            .agg(count_if(below_reorder()).alias("below_reorder"),
                 count_if(equals("is_shortage_risk", "Y")).alias("shortage_risk"),
                 F.count(F.lit(1)).alias("total_skus"))
            .orderBy(F.col("below_reorder").desc(), "plant_name"))


def stock_position(inventory: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level stock against reorder point, with the chart's shared axis limit."""
    lines = inventory_lines(inventory, plants, products).select(
        "inventory_id", "plant_name", "criticality", "current_stock", "reorder_point",
        "safety_stock", "days_of_stock", "is_shortage_risk")
    limit = lines.agg(F.greatest(F.max("reorder_point"), F.max("current_stock"))
                      .cast("int").alias("axis_limit"))
    return lines.crossJoin(F.broadcast(limit))


def days_of_stock_histogram(inventory: DataFrame, plants: DataFrame, products: DataFrame,
                            bins: int = 30) -> DataFrame:
    """Equal-width bins of days of stock from the least to the greatest value, plus the median."""
    spark = inventory.sparkSession
    vals = inventory_lines(inventory, plants, products).select(
        F.col("days_of_stock").alias("v")).filter(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        F.when(same, F.col("lo0") - F.lit(0.5)).otherwise(F.col("lo0")).cast("decimal(12,2)").alias("lo"),
        F.when(same, F.col("hi0") + F.lit(0.5)).otherwise(F.col("hi0")).cast("decimal(12,2)").alias("hi"))
    # Exact bin: floor(bins * (v - lo) / (hi - lo)) + 1 in decimal arithmetic, the maximum in the last bin.
    b = F.least(F.floor(F.lit(bins) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1,
                F.lit(bins)).cast("int")
    counts = vals.crossJoin(F.broadcast(bounds)).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("lines"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(
        F.broadcast(bounds))
    width = (F.col("hi") - F.col("lo")).cast("double") / F.lit(float(bins))
    med = exact_median(vals, "v").withColumnRenamed("v", "median_days_of_stock")
    out = grid.join(counts, "bin", "left").crossJoin(F.broadcast(med))
    return out.select(
        "bin",
        (F.col("lo").cast("double") + (F.col("bin") - 1).cast("double") * width).alias("bin_start"),
        (F.col("lo").cast("double") + F.col("bin").cast("double") * width).alias("bin_end"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.col("median_days_of_stock").cast("double")).orderBy("bin")


def inventory_kpis(inventory: DataFrame, plants: DataFrame, products: DataFrame) -> DataFrame:
    """One-row summary of the joined inventory lines."""
    lines = inventory_lines(inventory, plants, products)
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_sku_lines"),
        count_if(below_reorder()).alias("below_reorder"),
        count_if(equals("is_shortage_risk", "Y")).alias("shortage_risk_flagged"),
        F.min("days_of_stock").cast("double").alias("min_days_of_stock"),
        count_if(below_reorder() & is_in("criticality", ["High", "Critical"]))
        .alias("critical_below_reorder"))
    med = exact_median(lines, "days_of_stock")
    out = counts.crossJoin(med)
    return out.select("total_sku_lines", "below_reorder", "shortage_risk_flagged",
                      half_even("days_of_stock", 1).alias("median_days_of_stock"),
                      "min_days_of_stock", "critical_below_reorder")


def plant_exposure(plants: DataFrame, orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per plant: orders, spend and late share beside inventory lines at risk."""
    po = (orders.filter(F.col("plant_id").isNotNull()).groupBy("plant_id")
          .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_value_usd").alias("_spend"),
               count_if(equals("on_time_delivery", "N")).alias("_late")))
    inv = (inventory.filter(F.col("plant_id").isNotNull()).groupBy("plant_id")
           .agg(F.count(F.lit(1)).alias("_lines"), count_if(below_reorder()).alias("_below"),
                count_if(equals("is_shortage_risk", "Y")).alias("_flag")))
    j = plants.select("plant_id", "plant_name", "continent").join(po, "plant_id", "left") \
        .join(inv, "plant_id", "left")
    return j.select(
        "plant_id", "plant_name", "continent",
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"),
        millions(F.coalesce("_spend", F.lit(0)), 2).alias("spend_usd_m"),
        half_up(pct(F.col("_late"), F.col("_orders")), 1).alias("late_pct"),
        F.coalesce("_lines", F.lit(0)).cast("bigint").alias("inventory_lines"),
        F.coalesce("_below", F.lit(0)).cast("bigint").alias("below_reorder"),
        F.coalesce("_flag", F.lit(0)).cast("bigint").alias("shortage_flagged"))


def days_of_stock_median_approx(inventory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median days of stock per plant (quantile sketch, bounded memory).

    ``percentile_approx`` keeps a mergeable sketch per group, so a plant holding
    a large share of all lines is summarised in pieces and merged; with
    accuracy 10000 the rank error is at most 1/10000 of the plant's lines.
    """
    return (inventory.filter(F.col("days_of_stock").isNotNull())
            .groupBy("plant_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx(F.col("days_of_stock").cast("double"), 0.5, accuracy)
                 .alias("median_days")))
