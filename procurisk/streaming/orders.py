"""Structured Streaming ingestion of purchase orders and disruptions.

* ``ingest_orders_stream``: new order files are read as a stream, rows equal
  in every column are dropped across all batches (streaming deduplication
  keeps every seen row in checkpointed state, so nothing is dropped for
  arriving late), and new rows are appended to the orders table.  The file
  sink and the checkpoint make a restart neither lose nor repeat rows.
* ``late_rate_by_year_stream`` / ``open_disruptions_stream``: running totals
  over deduplicated rows; each micro-batch overwrites a snapshot of the full
  totals, which is idempotent if a batch is replayed after a restart.
* ``merge_purchase_orders``: upsert by po_id where a later row replaces an
  earlier version (corrections), as a join-and-rewrite (no table format
  with in-place MERGE is assumed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurisk.functions.columns import count_if, equals, half_up
from procurisk.sources.schemas import TABLES

STATE_CONF = {
    # RocksDB keeps large deduplication state on local disk with incremental
    # checkpoints instead of executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
                ) -> DataFrame:
    """Stream the Parquet files of ``source`` (a folder or glob) with the declared schema."""
    reader = spark.readStream.schema(TABLES[table].spark_schema())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def ingest_orders_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, wait: bool = True):
    """Append distinct new order rows to ``table_dir``; returns the streaming query."""
    for k, v in STATE_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    rows = read_stream(spark, source, "fact_purchase_orders", files_per_batch).dropDuplicates()
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start(table_dir))
    if wait:
        query.awaitTermination()
    return query


def _snapshot_stream(agg: DataFrame, table_dir: str, checkpoint_dir: str, wait: bool = True):
    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write_snapshot)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def late_rate_by_year_stream(spark: SparkSession, source: str, table_dir: str,
                             checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running late count, order count and late percentage per fiscal year."""
    rows = read_stream(spark, source, "fact_purchase_orders", files_per_batch).dropDuplicates()
    agg = rows.groupBy("fiscal_year").agg(
        count_if(equals("on_time_delivery", "N")).alias("late"), F.count(F.lit(1)).alias("total"))
    _snapshot_stream(agg, table_dir, checkpoint_dir)
    out = spark.read.parquet(table_dir)
    return out.select("fiscal_year", "late", "total",
                      half_up(F.col("late") * 100.0 / F.col("total"), 2).alias("late_pct"))


def open_disruptions_stream(spark: SparkSession, source: str, table_dir: str,
                            checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running disruptions, unresolved count, loss and latest start per supplier."""
    rows = read_stream(spark, source, "fact_disruptions", files_per_batch).dropDuplicates()
    agg = rows.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("disruptions"),
        count_if(equals("is_resolved", "N")).alias("unresolved"),
        F.sum("financial_loss_usd").cast("decimal(38,2)").alias("loss_usd"),
        F.max("start_date").alias("latest_start"))
    _snapshot_stream(agg, table_dir, checkpoint_dir)
    return spark.read.parquet(table_dir)


def merge_purchase_orders(current: DataFrame, updates: DataFrame, key: str = "po_id",
                          sequence: str | None = None) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``: an update replaces every current row
    with its key, and among several updates of one key the one with the highest
    ``sequence`` wins (arrival order).  Rows of keys without updates are kept as is.
    """
    cols = current.columns
    upd = updates
    if sequence:
        # Latest version per key in two steps.  Rows are dealt first, as combining whole
        # parts of a file would sort them in memory; a key with very many copies goes
        # to several tasks and never lands whole in one.
        dealt = upd.repartition(key, F.pmod(F.xxhash64(sequence), F.lit(16)))
        latest = dealt.groupBy(key).agg(
            F.max_by(F.struct(*[c for c in cols if c != key]), F.col(sequence)).alias("_v"))
        upd = latest.select(key, "_v.*")
    kept = current.join(upd.select(key).distinct(), key, "left_anti")
    return kept.unionByName(upd.select(*cols))


def upsert_in_arrival_order(orders: DataFrame, key: str = "po_id") -> DataFrame:
    """Apply all order rows of a file scan in order of arrival as upserts: the latest version per key wins.

    Rows arrive file by file, by modification time and then name, and in a file
    from top to bottom.  ``orders`` must come straight from a Parquet scan.
    """
    seq = orders.withColumn("_seq", F.struct("_metadata.file_modification_time", "_metadata.file_path",
                                             "_metadata.row_index"))
    return merge_purchase_orders(orders.limit(0), seq, key, "_seq")
