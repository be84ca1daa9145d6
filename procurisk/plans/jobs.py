"""Batch jobs over a folder of raw tables: load, audit, validate and the SQL analysis report.

Each job reads ``<in_dir>/<table>.parquet``, writes under ``out_dir`` (by
default a new folder under the session's checkpoint location) and returns a
small summary frame read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.operators import disruptions, inventory, quality, suppliers, values
from procurisk.session import scratch_path
from procurisk.sources.exports import convert_order_export as convert_lines
from procurisk.sources.schemas import ALL_TABLES, TABLE_NAMES
from procurisk.sources.tables import (Tables, conform_schema, export_query_pack, read_csv_table, read_table,
                                      table_path, write_csv_table, write_json_document)


def load_star_schema(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the eight raw tables with their declared types, drop exact repeats, write them.

    Rows sharing a key but differing elsewhere are all kept; nothing is
    trimmed or corrected.  A declared column absent from an input is filled
    with its declared default.  Writing overwrites, so a rerun gives the same
    tables.  Returns (table_name, rows_read, rows_kept).
    """
    out_dir = out_dir or scratch_path(spark, "load_star_schema")
    out = None
    for table in ALL_TABLES:
        raw = spark.read.parquet(table_path(in_dir, table.name))
        conformed = conform_schema(raw, table)
        kept = quality.drop_duplicate_rows(conformed)
        kept.write.mode("overwrite").parquet(table_path(out_dir, table.name))
        n_read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        n_kept = spark.read.parquet(table_path(out_dir, table.name)).agg(
            F.count(F.lit(1)).alias("rows_kept"))
        row = n_read.crossJoin(n_kept).select(F.lit(table.name).alias("table_name"),
                                              "rows_read", "rows_kept")
        out = row if out is None else out.unionByName(row)
    return out


def data_quality_audit(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count violations of every declared rule and set offending rows aside.

    Writes ``quarantine/<table>`` (partitioned by rule) and ``violation_counts``.
    """
    out_dir = out_dir or scratch_path(spark, "data_quality_audit")
    tables = {name: read_table(spark, in_dir, name) for name in TABLE_NAMES}
    counts = quality.data_quality_audit(tables, f"{out_dir}/quarantine")
    counts.write.mode("overwrite").parquet(f"{out_dir}/violation_counts")
    return spark.read.parquet(f"{out_dir}/violation_counts")


def validate_purchase_orders(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted orders to ``orders_clean`` and broken rows to ``orders_quarantine``."""
    out_dir = out_dir or scratch_path(spark, "validate_purchase_orders")
    t = Tables(spark, in_dir)
    accepted, quarantined = quality.validate_purchase_orders(
        t.fact_purchase_orders, t.dim_suppliers, t.dim_products, t.dim_plants)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/orders_clean")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/orders_quarantine")
    return spark.read.parquet(f"{out_dir}/orders_quarantine")


# The saved analyses of the SQL report, each run with its default parameters.
SQL_ANALYSES = ("supplier_shipment_delays", "risk_band_overview", "inventory_bottlenecks",
                "disruption_impact_top", "plant_inventory_health")


def sql_analysis_report(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the five saved analyses over the raw tables and export each as CSV.

    Also writes the inventory KPI document, plant bottleneck counts and the
    line-level stock positions.  Returns (query_name, result_rows).
    """
    out_dir = out_dir or scratch_path(spark, "sql_analysis_report")
    t = Tables(spark, in_dir)
    results = {
        "supplier_shipment_delays": suppliers.supplier_shipment_delays(
            t.fact_purchase_orders, t.dim_suppliers),
        "risk_band_overview": suppliers.risk_band_overview(
            t.dim_suppliers, t.fact_supplier_scorecard, t.fact_disruptions),
        "inventory_bottlenecks": inventory.inventory_bottlenecks(
            t.fact_inventory_buffer, t.dim_plants, t.dim_products),
        "disruption_impact_top": disruptions.disruption_impact_top(t.fact_disruptions),
        "plant_inventory_health": inventory.plant_inventory_health(
            t.fact_inventory_buffer, t.dim_plants),
    }
    paths = export_query_pack({n: results[n].coalesce(1) for n in SQL_ANALYSES}, out_dir)
    out = None
    for name in SQL_ANALYSES:
        path = paths[name]
        row = read_csv_table(spark, path).agg(
            F.count(F.lit(1)).alias("result_rows")).select(F.lit(name).alias("query_name"),
                                                          "result_rows")
        out = row if out is None else out.unionByName(row)
    write_json_document(inventory.inventory_kpis(t.fact_inventory_buffer, t.dim_plants,
                                                 t.dim_products), f"{out_dir}/inventory_kpis")
    write_csv_table(inventory.plant_bottleneck_counts(t.fact_inventory_buffer, t.dim_plants),
                    f"{out_dir}/plant_bottleneck_counts")
    write_csv_table(inventory.stock_position(t.fact_inventory_buffer, t.dim_plants,
                                             t.dim_products), f"{out_dir}/stock_position")
    return out


def column_profile(spark: SparkSession, in_dir: str) -> DataFrame:
    return quality.column_profile({name: read_table(spark, in_dir, name, conform=False)
                                   for name in TABLE_NAMES})


def standardized_columns(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every table with snake-case column names and money texts as numbers.

    Returns, per column of the written tables, its old and new name, its type,
    the rows, the values that are not NULL, and how many texts were no number
    and became NULL.
    """
    out_dir = out_dir or scratch_path(spark, "standardize_columns")
    out = None
    for name in TABLE_NAMES:
        raw = read_table(spark, in_dir, name, conform=False)
        path = table_path(out_dir, name)
        quality.standardize_columns(raw).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        before = raw.agg(*[F.count(F.col(f"`{c}`")).alias(f"_before{i}") for i, c in enumerate(raw.columns)])
        after = written.agg(F.count(F.lit(1)).alias("rows"),
                            *[F.count(c).alias(f"_after{i}") for i, c in enumerate(written.columns)])
        columns = F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(old).alias("source_column"), F.lit(new).alias("column_name"),
                     F.lit(dtype).alias("data_type"), F.col("rows"), F.col(f"_after{i}").alias("values"),
                     (F.col(f"_before{i}") - F.col(f"_after{i}")).alias("not_parsed"))
            for i, (old, (new, dtype)) in enumerate(zip(raw.columns, written.dtypes))])
        found = before.crossJoin(after).select(F.explode(columns).alias("c")).select("c.*")
        out = found if out is None else out.unionByName(found)
    return out


def convert_order_export(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the converted lines of the order export to ``orders``, and those with unreadable values also to ``set_aside``."""
    out_dir = out_dir or scratch_path(spark, "convert_order_export")
    convert_lines(read_table(spark, in_dir, "raw_order_export")).write.mode("overwrite").parquet(f"{out_dir}/orders")
    converted = spark.read.parquet(f"{out_dir}/orders")
    converted.filter(F.size("unreadable") > 0).write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    return converted


def frequent_values(spark: SparkSession, in_dir: str) -> DataFrame:
    """Values that more than one in a hundred rows hold, for every text column of the eight tables."""
    out = None
    for name in TABLE_NAMES:
        found = values.frequent_values(read_table(spark, in_dir, name, conform=False)).select(
            F.lit(name).alias("table_name"), "column_name", "value", "occurrences")
        out = found if out is None else out.union(found)
    return out


def domain_repairs(spark: SparkSession, in_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables with misspelt statuses, categories and flags repaired; returns every wrong value with its repair."""
    out_dir = out_dir or scratch_path(spark, "domain_repairs")
    tables = {name: read_table(spark, in_dir, name, conform=False) for name, _ in values.allowed_values()}
    for name, table in tables.items():
        values.repaired(table, name).write.mode("overwrite").parquet(table_path(out_dir, name))
    return values.domain_repairs(tables)
