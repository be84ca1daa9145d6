"""Order upserts: an update replaces every row of its key; the latest update wins."""

from procurisk.streaming.orders import merge_purchase_orders, upsert_in_arrival_order


def test_merge_replaces_by_key_with_latest_update(spark):
    current = spark.createDataFrame(
        [("PO1", "Delivered", 0), ("PO1", "Delivered", 0), ("PO2", "In Transit", 0),
         ("PO3", "Delayed", 4)], "po_id string, status string, delay_days int")
    updates = spark.createDataFrame(
        [("PO2", "Delayed", 3, 1), ("PO2", "Delivered", 5, 2), ("PO4", "Partial", 0, 1),
         ("PO3", "Delayed", 9, 7)], "po_id string, status string, delay_days int, seq long")
    merged = merge_purchase_orders(current, updates, "po_id", "seq")
    got = sorted(tuple(r) for r in merged.collect())
    # Brute force: keep current rows of keys without updates, add the highest-seq update per key.
    latest = {}
    for po, st, dd, seq in sorted(tuple(r) for r in updates.collect()):
        if po not in latest or seq > latest[po][1]:
            latest[po] = ((po, st, dd), seq)
    want = sorted([tuple(r) for r in current.collect() if r.po_id not in latest]
                  + [v[0] for v in latest.values()])
    assert got == want
    assert merged.columns == current.columns


def test_rows_are_dealt_before_versions_are_compared(spark, tmp_path):
    rows = [(f"PO{i % 7}", i, "x") for i in range(20)]
    spark.createDataFrame(rows, "po_id string, quantity_ordered int, status string").write.parquet(str(tmp_path / "orders"))
    merged = upsert_in_arrival_order(spark.read.parquet(str(tmp_path / "orders")))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")
    assert merged.count() == 7
