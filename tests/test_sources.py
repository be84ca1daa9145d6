"""Table registration, CSV and JSON round trips, and conforming to the declared schema."""

from pyspark.sql import functions as F

from procurisk.sources.schemas import TABLES
from procurisk.sources.tables import (Tables, conform_schema, distinct_rows, json_round_trip,
                                      read_csv_table, register_tables, write_csv_table)


def test_register_tables_and_sql(spark, sf001):
    counts = {r.table_name: r.rows for r in register_tables(spark, sf001).collect()}
    assert set(counts) == set(TABLES)
    n = spark.sql("SELECT count(*) AS n FROM fact_purchase_orders").first().n
    assert n == counts["fact_purchase_orders"]


def test_csv_round_trip_keeps_declared_types(spark, sf001, tmp_path):
    df = Tables(spark, sf001).fact_disruptions
    write_csv_table(df, str(tmp_path / "d"))
    back = read_csv_table(spark, str(tmp_path / "d"), "fact_disruptions")
    assert back.dtypes == df.dtypes
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_json_round_trip(spark, sf001, tmp_path):
    doc = Tables(spark, sf001).fact_disruptions.agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("financial_loss_usd").alias("loss"))
    assert json_round_trip(doc, str(tmp_path / "j")).collect() == doc.collect()


def test_conform_supplies_defaults(spark):
    raw = spark.createDataFrame([("PO1", "5")], "po_id string, delay_days string")
    row = conform_schema(raw, "fact_purchase_orders").first()
    assert row.delay_days == 5 and row.on_time_delivery == "Y" and row.status is None


def test_distinct_rows_are_compared_only_after_they_are_dealt_by_content(spark, tmp_path):
    rows = [("a", None), ("a", None), (None, None), (None, None), ("a", 1), ("b", 1)]
    spark.createDataFrame(rows, "k string, v int").write.parquet(str(tmp_path / "t"))
    kept = distinct_rows(spark.read.parquet(str(tmp_path / "t")))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(set(rows), key=str)
    plan = kept._jdf.queryExecution().sparkPlan().toString() + kept._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan[plan.rindex("Exchange"):]
    assert "hashpartitioning(k" in before_exchange and "HashAggregate" not in before_exchange
