"""Entry points of the streaming jobs as functions of ``(spark, data_dir)``.

Each run streams the table file(s) of ``data_dir`` into a fresh output folder
under the checkpoint location and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from procurisk.session import scratch_path
from procurisk.sources.tables import Tables
from procurisk.streaming import alerts
from procurisk.streaming import orders as stream_ops


def stream_source(data_dir: str, table: str) -> str:
    """The table's files (and any later arrivals named after it) as a file-stream glob."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def ingest_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "ingest_orders_stream")
    stream_ops.ingest_orders_stream(spark, stream_source(data_dir, "fact_purchase_orders"),
                                    f"{root}/orders", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/orders")


def late_rate_by_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "late_rate_by_year_stream")
    return stream_ops.late_rate_by_year_stream(
        spark, stream_source(data_dir, "fact_purchase_orders"), f"{root}/totals", f"{root}/_checkpoint")


def open_disruptions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "open_disruptions_stream")
    return stream_ops.open_disruptions_stream(
        spark, stream_source(data_dir, "fact_disruptions"), f"{root}/totals", f"{root}/_checkpoint")


def merge_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_ops.upsert_in_arrival_order(
        Tables(spark, data_dir, conform=False).fact_purchase_orders)


def late_turn_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "late_turn_alerts_stream")
    return alerts.late_turn_alerts_stream(spark, stream_source(data_dir, "fact_order_arrivals"),
                                          f"{root}/alerts", f"{root}/_checkpoint")
