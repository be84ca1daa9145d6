"""Streaming ingestion: exact de-duplication across batches and restarts."""

from pyspark.sql import functions as F

from procurisk.sources.tables import Tables
from procurisk.streaming import orders as stream_ops


def test_ingest_survives_restart_without_loss_or_repeats(spark, sf001, tmp_path):
    orders = Tables(spark, sf001).fact_purchase_orders
    first, second = orders.randomSplit([0.5, 0.5], seed=1)
    # The second batch repeats some rows of the first to exercise cross-batch de-duplication.
    second = second.unionByName(first.limit(50))
    src = tmp_path / "incoming"
    first.write.parquet(str(src / "batch1"))
    files = sorted(str(p) for p in (src / "batch1").glob("*.parquet"))
    glob = str(src / "*" / "*.parquet")
    out, ckpt = str(tmp_path / "orders"), str(tmp_path / "ckpt")
    stream_ops.ingest_orders_stream(spark, glob, out, ckpt)
    second.write.parquet(str(src / "batch2"))
    stream_ops.ingest_orders_stream(spark, glob, out, ckpt)
    stream_ops.ingest_orders_stream(spark, glob, out, ckpt)
    got = spark.read.parquet(out)
    assert files
    assert got.count() == orders.dropDuplicates().count()
    assert got.dropDuplicates().count() == got.count()


def test_running_totals_stream(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    Tables(spark, sf001).fact_disruptions.write.parquet(src)
    out = stream_ops.open_disruptions_stream(spark, src + "/*.parquet", str(tmp_path / "t"),
                                             str(tmp_path / "c"))
    want = Tables(spark, sf001).fact_disruptions.dropDuplicates().groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"))
    got = {r.supplier_id: r.disruptions for r in out.collect()}
    assert got == {r.supplier_id: r.n for r in want.collect()}
