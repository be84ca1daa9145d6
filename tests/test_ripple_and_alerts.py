"""Disruptions along dependencies, and alerts on orders that turn late, against plain Python."""

import random
from decimal import Decimal

from procurisk.operators.network import disruption_ripple
from procurisk.streaming.alerts import ARRIVAL, late_turn_alerts_stream


def test_fewest_hops_to_a_hit_supplier(spark):
    draw = random.Random(6)
    names = [f"S{i}" for i in range(40)]
    for _ in range(3):
        edges = [(draw.choice([*names, None]), draw.choice([*names, None]), draw.choice("YYYN")) for _ in range(60)]
        edges += [(f"C{i}", f"C{i + 1}", "Y") for i in range(9)] + [("C9", "C9", "Y")] + edges[:5]
        events = [(draw.choice(names), "High", "N"), ("C9", "Critical", "N"), ("S1", "high", "N"), ("S2", "High", "Y"), (None, "High", "N")]
        orders = [("O1", "C0", Decimal("2.50")), ("O1", "C0", Decimal("2.50")), ("O2", "C0", None), ("O3", "S1", Decimal("1.00"))]
        found = disruption_ripple(
            spark.createDataFrame(events * 2, "supplier_id string, severity string, is_resolved string"),
            spark.createDataFrame(edges, "source_supplier_id string, target_supplier_id string, is_critical_path string"),
            spark.createDataFrame(orders, "po_id string, supplier_id string, total_value_usd decimal(18,2)")).collect()
        hops = {events[0][0]: 0, "C9": 0}
        for _ in edges:
            for source, target, critical in edges:
                if critical == "Y" and source and target in hops:
                    hops[source] = min(hops.get(source, 99), hops[target] + 1)
        assert {r.supplier_id: r.hops for r in found} == hops and len(found) == len(hops)
        assert [(r.orders, r.order_value) for r in found if r.supplier_id == "C0"] == [(2, Decimal("2.50"))]


def test_same_alerts_for_any_batches_and_after_a_restart(spark, tmp_path):
    draw = random.Random(7)
    rows = [(i, i // 25, f"PO{draw.randrange(30)}", draw.choice(["S1", None]), draw.choice([None, 3]), Decimal("5.00"),
             draw.choice(["Y", "N", "n", None])) for i in range(200)]
    last, expected = {}, set()
    for i, file, po, *_, flag in rows:
        if po in last and flag == "N" and last[po][0] != "N":
            expected.add((i, po, *last[po]))
        last[po] = flag, file
    assert len(expected) > 20

    def deliver(folder, files):
        for file in files:
            own = [r for r in rows if r[1] == file]
            draw.shuffle(own)
            spark.createDataFrame(own, ARRIVAL).coalesce(1).write.mode("append").parquet(str(tmp_path / folder))

    def alerts(folder, files_per_batch):
        found = late_turn_alerts_stream(spark, str(tmp_path / folder), str(tmp_path / f"{folder}-alerts"),
                                        str(tmp_path / f"{folder}-state"), files_per_batch).collect()
        assert len(found) == len({r.arrival_id for r in found})
        return {(r.arrival_id, r.po_id, r.previous_flag, r.previous_file_no) for r in found}

    deliver("at-once", range(8))
    assert alerts("at-once", None) == expected
    deliver("weekly", range(5))
    assert alerts("weekly", 1) == {e for e in expected if e[0] < 125}
    deliver("weekly", range(5, 8))  # started again with more files
    assert alerts("weekly", 1) == expected == alerts("weekly", 1)
