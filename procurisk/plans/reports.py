"""Entry points: each analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the eight tables as ``<table>.parquet``.
Each function scans the tables it needs (lazily, so Catalyst prunes columns
and pushes filters into the scan) and returns the analysis as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.operators import disruptions as dis_ops
from procurisk.operators import features as feat_ops
from procurisk.operators import inventory as inv_ops
from procurisk.operators import network as net_ops
from procurisk.operators import stats as stat_ops
from procurisk.operators import suppliers as sup_ops
from procurisk.sources.tables import Tables


def supplier_shipment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.supplier_shipment_delays(t.fact_purchase_orders, t.dim_suppliers)


def supplier_scorecard_ranking(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.supplier_scorecard_ranking(t.fact_supplier_scorecard, t.dim_suppliers, year)


def supplier_delivery_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.supplier_delivery_by_year(t.fact_purchase_orders, t.dim_suppliers)


def scorecard_qoq_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup_ops.scorecard_qoq_trend(Tables(spark, data_dir).fact_supplier_scorecard)


def top_suppliers_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.top_suppliers_by_continent(t.fact_purchase_orders, t.dim_suppliers)


def risk_band_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.risk_band_overview(t.dim_suppliers, t.fact_supplier_scorecard,
                                      t.fact_disruptions)


def single_points_of_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.single_points_of_failure(t.dim_suppliers, t.fact_purchase_orders,
                                            t.fact_disruptions)


def supplier_risk_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.supplier_risk_quadrants(t.dim_suppliers, t.fact_purchase_orders,
                                           t.fact_supplier_scorecard, t.fact_disruptions)


def supplier_exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.supplier_exposure_summary(t.dim_suppliers, t.fact_purchase_orders,
                                             t.fact_supplier_scorecard, t.fact_disruptions)


def geographic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sup_ops.geographic_concentration(t.dim_suppliers, t.fact_purchase_orders,
                                            t.fact_disruptions)


# Disruptions -------------------------------------------------------------

def disruption_loss_by_type_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_loss_by_type_severity(Tables(spark, data_dir).fact_disruptions)


def disruption_impact_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_impact_top(Tables(spark, data_dir).fact_disruptions)


def chronic_disruption_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return dis_ops.chronic_disruption_suppliers(t.dim_suppliers, t.fact_disruptions)


def disruption_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_month_heatmap(Tables(spark, data_dir).fact_disruptions)


def expected_annual_loss(spark: SparkSession, data_dir: str, years: float = 4.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return dis_ops.expected_annual_loss(t.dim_suppliers, t.fact_disruptions, years)


def disruption_type_severity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_type_severity_matrix(Tables(spark, data_dir).fact_disruptions)


def disruption_loss_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_loss_by_type(Tables(spark, data_dir).fact_disruptions)


def disruption_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dis_ops.disruption_type_dimension(Tables(spark, data_dir).fact_disruptions)


# Inventory ---------------------------------------------------------------

def shortage_by_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.shortage_by_criticality(t.fact_inventory_buffer, t.dim_plants, t.dim_products)


def replenishment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.replenishment_list(t.fact_inventory_buffer, t.dim_plants, t.dim_products,
                                      t.fact_purchase_orders, t.dim_suppliers)


def replenishment_suppliers_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.replenishment_suppliers_distinct(t.fact_inventory_buffer,
                                                    t.fact_purchase_orders, t.dim_suppliers)


def stock_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv_ops.stock_quartiles(Tables(spark, data_dir).fact_inventory_buffer)


def inventory_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.inventory_bottlenecks(t.fact_inventory_buffer, t.dim_plants, t.dim_products)


def plant_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.plant_inventory_health(t.fact_inventory_buffer, t.dim_plants)


def plant_bottleneck_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.plant_bottleneck_counts(t.fact_inventory_buffer, t.dim_plants)


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.stock_position(t.fact_inventory_buffer, t.dim_plants, t.dim_products)


def days_of_stock_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.days_of_stock_histogram(t.fact_inventory_buffer, t.dim_plants, t.dim_products)


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.inventory_kpis(t.fact_inventory_buffer, t.dim_plants, t.dim_products)


def plant_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inv_ops.plant_exposure(t.dim_plants, t.fact_purchase_orders, t.fact_inventory_buffer)


def days_of_stock_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return inv_ops.days_of_stock_median_approx(Tables(spark, data_dir).fact_inventory_buffer)


# Statistics --------------------------------------------------------------

def delay_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stat_ops.delay_zscore_anomalies(t.fact_purchase_orders, t.dim_suppliers)


def rolling_otd(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.rolling_otd(Tables(spark, data_dir).fact_supplier_scorecard)


def lead_time_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stat_ops.lead_time_volatility(t.dim_suppliers, t.fact_purchase_orders)


def _order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat_ops.order_table(t.fact_purchase_orders, t.dim_suppliers)


def delivery_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.delivery_outcome_counts(_order_table(spark, data_dir))


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.late_rate_by_category(_order_table(spark, data_dir))


def late_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.late_rate_by_year(_order_table(spark, data_dir))


def supplier_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.supplier_band_counts(Tables(spark, data_dir).dim_suppliers)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return stat_ops.correlation_matrix(t.fact_purchase_orders, t.dim_suppliers,
                                       t.fact_supplier_scorecard, t.fact_disruptions,
                                       t.fact_supplier_network)


def order_value_p90_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.order_value_p90_approx(Tables(spark, data_dir).fact_purchase_orders)


def distinct_products_per_supplier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.distinct_products_per_supplier_approx(
        Tables(spark, data_dir).fact_purchase_orders)


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return stat_ops.date_dimension(Tables(spark, data_dir).fact_purchase_orders)


# Features ----------------------------------------------------------------

def supplier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat_ops.supplier_features(t.dim_suppliers, t.fact_supplier_scorecard,
                                      t.fact_disruptions, t.fact_supplier_network)


def order_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return feat_ops.order_feature_table(t.fact_purchase_orders, t.dim_suppliers, t.dim_products,
                                        t.fact_supplier_scorecard, t.fact_disruptions,
                                        t.fact_supplier_network)


# Network -----------------------------------------------------------------

def network_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return net_ops.network_bottlenecks(t.dim_suppliers, t.fact_supplier_network)


def network_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return net_ops.network_hubs(t.dim_suppliers, t.fact_supplier_network)


def dependency_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_ops.dependency_chains(Tables(spark, data_dir).fact_supplier_network)


def dependency_chains_full_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_ops.dependency_chains_full_path(Tables(spark, data_dir).fact_supplier_network)


def dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return net_ops.dependency_reach(Tables(spark, data_dir).fact_supplier_network)


def disruption_ripple(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return net_ops.disruption_ripple(t.fact_disruptions, t.fact_supplier_network, t.fact_purchase_orders)
