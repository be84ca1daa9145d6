"""Rounding, exports, upserts, reach and the weekly refresh on small made-up rows with known answers."""

import datetime as dt
import os
import statistics
from decimal import Decimal

import pytest

from procurisk.operators import network
from procurisk.plans import jobs, training
from procurisk.sources.schemas import TABLE_NAMES
from procurisk.sources.tables import Tables, read_csv_table, read_table, write_csv_table
from procurisk.streaming.orders import upsert_in_arrival_order

from .test_cases import edges, frame


def order(i, **kw):
    return {"po_id": f"PO{i}", "supplier_id": "S1", "total_value_usd": Decimal("10.00"), "fiscal_year": 2024, **kw}


def test_standard_columns_are_written(spark, sf001, tmp_path):
    """One table has made-up headings and money texts."""
    for name in TABLE_NAMES:
        read_table(spark, sf001, name).limit(5).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    texts = spark.createDataFrame([("P1", "$1,234.50"), ("P2", "(12.00)"), ("P3", "none")], ["Plant ID", "Annual Output (USD)"])
    texts.write.mode("overwrite").parquet(str(tmp_path / "in" / "dim_plants.parquet"))
    found = jobs.standardized_columns(spark, str(tmp_path / "in"), str(tmp_path / "out")).filter("table_name = 'dim_plants'")
    assert {(r.column_name, r.rows, r["values"], r.not_parsed) for r in found.collect()} == {
        ("plant_id", 3, 3, 0), ("annual_output_usd", 3, 2, 1)}
    back = spark.read.parquet(str(tmp_path / "out" / "dim_plants.parquet"))
    assert {r.plant_id: r.annual_output_usd for r in back.collect()} == {
        "P1": Decimal("1234.50"), "P2": Decimal("-12.00"), "P3": None}


def test_reach_follows_long_chains_and_cycles(spark):
    chain = [(f"A{i}", f"A{i + 1}", "Y") for i in range(12)] + [("C1", "C2", "Y"), ("C2", "C1", "Y")]
    found = {r.supplier_id: (r.reachable, r.max_hops) for r in network.dependency_reach(edges(spark, chain)).collect()}
    assert found["A0"] == (12, 12) and found["A11"] == (1, 1) and found["C1"] == found["C2"] == (1, 1)


def test_network_counts(spark):
    net = edges(spark, [("A", "B", "Y"), ("C", "B", "N"), ("B", "D", "N")])
    named = frame(spark, "dim_suppliers", [{"supplier_id": s, "supplier_name": s} for s in "ABCD"])
    hub = network.network_hubs(named, net).first()
    assert (hub.supplier_id, hub.total_degree) == ("B", 3)
    deepest = network.network_bottlenecks(named, net).first()
    assert (deepest.supplier_id, deepest.times_depended_on) == ("B", 2)


def test_csv_keeps_blanks_around_texts(spark, odd, tmp_path):
    orders = Tables(spark, odd).fact_purchase_orders
    write_csv_table(orders, str(tmp_path / "orders"))
    back = read_csv_table(spark, str(tmp_path / "orders"), "fact_purchase_orders")
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_later_file_wins_whatever_its_size(spark, tmp_path):
    new = [order(i, status="New") for i in range(3000)]
    for name, rows, time in (("a", [order(1, status="Old")], 1_000_000), ("b", new, 2_000_000)):
        frame(spark, "fact_purchase_orders", rows).coalesce(1).write.parquet(str(tmp_path / name))
        for path in (tmp_path / name).glob("*.parquet"):
            path.rename(tmp_path / f"{name}.parquet")
            os.utime(tmp_path / f"{name}.parquet", (time, time))
    both = spark.read.parquet(str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet"))
    found = upsert_in_arrival_order(both)
    assert found.count() == 3000 and found.filter("status = 'Old'").count() == 0


def test_supplier_ranking_is_written_by_several_tasks(spark, sf001, tmp_path):
    """The risk scores are made up."""
    scored = Tables(spark, sf001).fact_purchase_orders.selectExpr(
        "supplier_id", "total_value_usd", "0 is_late", "cast(pmod(hash(supplier_id), 100) as double) risk_score")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        training.write_supplier_ranking(Tables(spark, sf001), scored, str(tmp_path / "ranking"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted((tmp_path / "ranking").glob("part-*.csv"))
    risks = [float(r.avg_risk) for f in files for r in spark.read.option("header", True).csv(str(f)).collect() if r.avg_risk]
    assert len(files) > 1 and len(risks) > 1 and risks == sorted(risks, reverse=True)


def test_weekly_refresh_adds_only_what_is_new(spark, sf001, tmp_path, monkeypatch):
    """Four runs: a first load, a correction with one new order, nothing new, and one after a stop between the tables."""
    tables = Tables(spark, sf001)
    for name in ("dim_suppliers", "dim_products", "fact_supplier_scorecard", "fact_disruptions", "fact_supplier_network"):
        tables[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    orders = tables.fact_purchase_orders.dropDuplicates().orderBy("po_id").limit(300)
    orders.write.parquet(str(tmp_path / "fact_purchase_orders.parquet"))
    _, model, raw = training.train(Tables(spark, str(tmp_path)), n_trees=3, max_depth=3, anomaly_trees=5)
    places = [str(tmp_path / x) for x in ("models", "scored", "fact")]
    training.save_for_refresh(spark, model, raw, places[0])
    first = training.score_new_orders(spark, str(tmp_path), *places).count()
    assert first >= 300

    changed = orders.limit(1).withColumns({"on_time_delivery": _other_flag()})
    fresh = changed.selectExpr("'PO999999999' po_id", *[c for c in orders.columns if c != "po_id"])
    changed.unionByName(fresh).write.mode("append").parquet(str(tmp_path / "fact_purchase_orders.parquet"))
    added = training.score_new_orders(spark, str(tmp_path), *places).collect()
    assert {r.po_id for r in added} == {changed.first().po_id, "PO999999999"}
    assert min(r.po_key for r in added) == first + 1 and all(r.risk_score is not None for r in added)
    assert training.score_new_orders(spark, str(tmp_path), *places).count() == 0

    again = str(tmp_path / "fact-after-stop")
    assert training.score_new_orders(spark, str(tmp_path), *places[:2], again).count() == first + len(added)

    files = [fresh.selectExpr("* except (po_id)", f"'PO99999999{n}' po_id", f"{n} file_no") for n in (2, 1)]
    arrivals = files[0].unionByName(files[1]).unionByName(changed.selectExpr("*", "2 file_no"))
    passes, score = [], training.score_versions
    monkeypatch.setattr(training, "score_versions", lambda *args, **kwargs: passes.append(1) or score(*args, **kwargs))
    fact = training.score_arrivals(spark, str(tmp_path), arrivals, places[0], str(tmp_path / "weeks"), str(tmp_path / "weekly-fact"))
    late = {r.po_id: r.po_key for r in fact.filter(f"po_key > {first + len(added)}").collect()}
    assert len(passes) == 1  # the files are added one by one, but scored together
    assert late == {"PO999999991": first + len(added) + 1, "PO999999992": first + len(added) + 2}


def _other_flag():
    from pyspark.sql import functions as F
    return F.when(F.col("on_time_delivery") == "Y", "N").otherwise("Y")
