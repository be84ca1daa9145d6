"""Hand-made cases with known answers, built as small frames in the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurisk.operators import evaluation, network
from procurisk.sources.schemas import TABLES


def frame(spark, table, rows):
    """Rows given as dicts; unspecified declared columns are NULL."""
    cols = TABLES[table].column_names
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, TABLES[table].spark_schema())


def supplier(spark, **kw):
    base = {"supplier_id": "S1", "supplier_name": "Acme", "continent": "Europe",
            "country_name": "Freedonia", "tier": "Tier 1", "category": "Metals",
            "risk_band": "High", "is_sole_source": "Y", "lead_time_days": 10}
    base.update(kw)
    return frame(spark, "dim_suppliers", [base])


def edges(spark, rows):
    return frame(spark, "fact_supplier_network", [
        {"edge_id": f"E{i}", "source_supplier_id": a, "target_supplier_id": b,
         "is_critical_path": c, "annual_flow_usd": Decimal("10000.00"), "dependency_type": "Component"}
        for i, (a, b, c) in enumerate(rows)])


def test_chain_path_omits_second_node(spark):
    net = edges(spark, [("A", "B", "Y"), ("B", "C", "N"), ("C", "B", "N")])
    rows = sorted((r.hop, r.path) for r in network.dependency_chains(net).collect())
    assert rows == [(1, "A"), (2, "A -> C"), (3, "A -> C -> B")]


def test_chain_substring_guard(spark):
    net = edges(spark, [("S10", "S2", "Y"), ("S2", "S1", "N")])
    assert [r.hop for r in network.dependency_chains(net).collect()] == [1]


def test_full_path_walks_never_revisit(spark):
    net = edges(spark, [("A", "B", "Y"), ("B", "C", "N"), ("C", "B", "N"), ("C", "A", "N")])
    rows = sorted((r.hop, r.path) for r in network.dependency_chains_full_path(net).collect())
    assert rows == [(1, "A -> B"), (2, "A -> B -> C")]


def test_dependency_reach_matches_breadth_first_search(spark):
    import random
    rnd = random.Random(7)
    pairs = [(f"S{rnd.randrange(12)}", f"S{rnd.randrange(12)}", "Y") for _ in range(30)]
    pairs += [("S99", "S99", "Y")]
    got = {r.supplier_id: (r.reachable, r.max_hops)
           for r in network.dependency_reach(edges(spark, pairs)).collect()}
    adj = {}
    for a, b, _ in pairs:
        adj.setdefault(a, set()).add(b)
    for src in adj:
        dist, frontier, d = {}, {src}, 0
        while frontier:
            d += 1
            nxt = {b for a in frontier for b in adj.get(a, ()) if b != src and b not in dist}
            for b in nxt:
                dist[b] = d
            frontier = nxt
        assert got[src] == (len(dist), max(dist.values(), default=0)), src


def test_auc_and_average_precision(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)],
                               "late_probability double, is_late int")
    assert evaluation.auc(df, "late_probability").first()[0] == pytest.approx(0.75)
    assert evaluation.average_precision(df).first()[0] == pytest.approx(0.8333)


def test_cost_and_saving():
    # Counts solved from the published recall and cost figures.
    tp, fn, fp = 826, 26, 1113
    assert fn * evaluation.COST_FN + fp * evaluation.COST_FP == 979800
    baseline = (tp + fn) * evaluation.COST_FN
    assert baseline == 10224000
    assert round((1 - 979800 / baseline) * 100, 1) == 90.4
    assert round(tp / (tp + fn), 4) == 0.9695


def test_recommendation_on_small_sweep(spark):
    df = spark.createDataFrame([(0.9, 1), (0.7, 1), (0.2, 0), (0.1, 0), (0.6, 0)],
                               "late_probability double, is_late int")
    sweep = evaluation.threshold_sweep(df)
    assert sweep.count() == 91
    rec = evaluation.alert_recommendation(
        sweep, df.agg(F.sum("is_late").alias("n_late"))).first()
    # The grid value labelled 0.60 is 0.6000000000000001, so the on-time order
    # scored exactly 0.6 is not flagged there: 0.60 is the first zero-cost threshold.
    assert rec.fn == 0 and rec.fp == 0 and rec.recommended_threshold == 0.6
    assert rec.saving_pct == 100.0


def test_threshold_grid_matches_spacing():
    grid = evaluation.threshold_grid()
    assert len(grid) == 91 and grid[0] == 0.05 and grid[-1] == 0.95
    assert all(abs(g - (0.05 + i / 100)) < 1e-12 for i, g in enumerate(grid))
