"""Model features of a few made-up orders and suppliers, worked out by hand."""

from decimal import Decimal

import numpy as np
import pytest

from procurisk.operators import features
from tests.test_cases import frame


@pytest.fixture(scope="module")
def tables(spark):
    suppliers = [
        {"supplier_id": "S1", "tier": "Tier 2", "is_sole_source": "Y", "lead_time_days": 10, "established_year": 2000,
         "risk_band": "High", "category": "Metals"},
        {"supplier_id": "S2", "tier": "Unrated", "is_sole_source": "N", "lead_time_days": 30, "risk_band": "Low", "category": "Metals"},
        {"supplier_id": "S2", "tier": "Unrated", "is_sole_source": "y", "lead_time_days": None, "risk_band": "Low", "category": "Metals"}]
    scores = [
        {"score_id": "A", "supplier_id": "S1", "otd_score": Decimal(80), "quality_score": Decimal(70), "incidents_reported": 1},
        {"score_id": "B", "supplier_id": "S1", "otd_score": Decimal(90), "incidents_reported": 2}]
    disruptions = [{"disruption_id": "D1", "supplier_id": "S1", "financial_loss_usd": Decimal(100), "duration_days": 3},
                   {"disruption_id": "D2", "supplier_id": "S1", "duration_days": 6},
                   {"disruption_id": "D3", "duration_days": 50}]
    edges = [("S1", "S2", "Y"), ("S1", "S3", "N"), ("S1", None, "Y"), ("S2", "S1", "Y")]
    products = [{"product_id": "P1", "criticality": "High", "unit_cost_usd": Decimal("2.50"), "bom_components": 4},
                {"product_id": "P2", "criticality": "Low"}]
    order = {"supplier_id": "S1", "product_id": "P1", "quantity_ordered": 4, "status": "Delivered", "on_time_delivery": "Y"}
    orders = [order | {"po_id": "PO1", "total_value_usd": Decimal(50), "on_time_delivery": "N"},
              order | {"po_id": "PO2", "total_value_usd": Decimal(10), "product_id": "P2"},
              order | {"po_id": "PO3", "total_value_usd": Decimal(20), "supplier_id": "S2"},
              order | {"po_id": "PO4", "total_value_usd": None, "supplier_id": None, "product_id": None, "status": None,
                       "quantity_ordered": None, "on_time_delivery": None}]
    return {
        "suppliers": frame(spark, "dim_suppliers", suppliers + suppliers[:1]),  # repeated rows count once
        "scorecard": frame(spark, "fact_supplier_scorecard", scores + scores[:1]),
        "disruptions": frame(spark, "fact_disruptions", disruptions + disruptions[:1]),
        "network": frame(spark, "fact_supplier_network", [
            {"edge_id": str(i), "source_supplier_id": a, "target_supplier_id": b, "is_critical_path": c}
            for i, (a, b, c) in enumerate(edges + edges[-1:])]),
        "products": frame(spark, "dim_products", products + products[:1]),
        "orders": frame(spark, "fact_purchase_orders", orders + orders[:1])}


def test_supplier_features(tables):
    found = features.supplier_features(*[tables[t] for t in ("suppliers", "scorecard", "disruptions", "network")]).collect()
    first, *others = sorted(found, key=lambda r: (r.supplier_id, r.is_sole_source_b))
    assert first.asDict() == {
        "supplier_id": "S1", "otd": 85, "quality": 70, "cost": None, "respons": None, "sustain": None, "composite": None,
        "incidents": 3, "n_disruptions": 2, "disruption_loss": 100, "avg_dis_duration": 4.5,
        "n_downstream": 3, "n_upstream": 2, "n_critical_edges": 2, "is_sole_source_b": 1, "tier_num": 2, "supplier_age": 25}
    assert len(others) == 2
    for row in others:
        assert (row.otd, row.incidents, row.n_disruptions, row.disruption_loss, row.avg_dis_duration) == (None, 0, 0, 0, 0)
        assert (row.n_downstream, row.n_upstream, row.n_critical_edges) == (2, 1, 2)
        assert (row.is_sole_source_b, row.tier_num, row.supplier_age) == (0, None, None)


def order_features(tables, **kw):
    return features.order_feature_table(*[tables[t] for t in (
        "orders", "suppliers", "products", "scorecard", "disruptions", "network")], **kw)


def test_order_features(tables):
    rows = sorted(order_features(tables).collect(), key=lambda r: (r.po_id, r.lead_time_days))
    assert [r.po_id for r in rows] == ["PO1", "PO2", "PO3", "PO3", "PO4"]  # S2 has two differing rows
    # values 10, 20, 20, 50: the 90th percentile is 20 + 0.7 * 30 = 41
    assert [r.high_value_order for r in rows] == [1, 0, 0, 0, 0]
    # lead times 10, 10, 30 have the median 10, which fills the gaps
    assert [r.lead_time_days for r in rows] == [10, 10, 10, 30, 10]
    assert [r.order_value_per_unit for r in rows] == [10, 2, 4, 4, 0]
    assert [r.crit_flag for r in rows] == [1, 0, 1, 1, 0]
    assert [r.is_late for r in rows] == [1, 0, 0, 0, 0]
    assert [(r.unit_cost_usd, r.bom_components) for r in rows] == [(2.5, 4), (0, 0), (2.5, 4), (2.5, 4), (0, 0)]
    assert [(r.otd, r.supplier_age, r.tier_num) for r in rows] == [(85, 25, 2), (85, 25, 2), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert rows[0].onehot == {"status_Delivered": 1, "risk_band_High": 1, "risk_band_Low": 0, "category_Metals": 1,
                              "criticality_High": 1, "criticality_Low": 0}
    assert rows[0].onehot.keys() == rows[4].onehot.keys() and not any(rows[4].onehot.values())


def test_new_orders_take_the_fitted_values(tables):
    rows = order_features(tables, fill={"p90": 15.0, "lead_median": 7.0}, vocabulary=[("status", "Lost")]).collect()
    assert {r.po_id: r.high_value_order for r in rows} == {"PO1": 1, "PO2": 0, "PO3": 1, "PO4": 0}
    assert {r.lead_time_days for r in rows} == {7, 10, 30}
    assert all(r.onehot == {"status_Lost": 0} for r in rows)
