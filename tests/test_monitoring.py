"""Monitoring reports against plain Python, on made-up orders with nulls, repeats and ties."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from procurisk.operators import monitoring

DAY = date(2024, 1, 1)  # a Monday
LEVELS = ["Low", "Medium", "High", "Critical"]


@pytest.fixture(scope="module")
def facts(spark):
    draw = random.Random(4)

    def day():
        return draw.choice([None, *[DAY + timedelta(draw.randrange(120)) for _ in range(8)]])

    scored = [(f"PO{i}", draw.choice(["S1", "S2", "S3", None]), draw.choice(["P1", "P2", "P9", None]), draw.choice(["A", None]),
               day(), draw.choice([2024, None]), draw.choice([None, Decimal("10.50"), Decimal("7.25")]), 50.0,
               draw.choice(LEVELS), draw.randrange(2)) for i in range(120)]
    events = [(f"D{i}", draw.choice(["S1", "S4", None]), day(), day(), draw.choice([2024, 2025]),
               draw.choice([None, Decimal("100.00")])) for i in range(60)]
    orders = [(f"O{i}", f"S{draw.randrange(1, 6)}" if i % 9 else None, draw.choice(["P1", "P2", None]),
               draw.choice(["Delivered", "Delivered", "delivered"]), draw.choice(["Y", "Y", "N", None])) for i in range(90)]
    return {
        "scored": (scored, spark.createDataFrame(scored, "po_id string, supplier_id string, product_id string, plant_id string, "
                   "order_date date, fiscal_year int, total_value_usd decimal(18,2), risk_score double, risk_level string, is_late int")),
        "events": (events, spark.createDataFrame(events + events[:5], "disruption_id string, supplier_id string, start_date date, "
                   "end_date date, fiscal_year int, financial_loss_usd decimal(18,2)")),
        "orders": (orders, spark.createDataFrame(orders + orders[:20], "po_id string, supplier_id string, product_id string, "
                   "status string, on_time_delivery string"))}


def test_weekly_report(facts):
    (scored, scored_df), (events, events_df) = facts["scored"], facts["events"]
    found = monitoring.weekly_risk_report(scored_df, events_df).orderBy("week_start").collect()
    days = [r[4] for r in scored if r[4]] + [e[2] for e in events if e[2]]
    monday = min(days) - timedelta(min(days).weekday())
    for row in found:
        week = [r for r in scored if r[4] and monday <= r[4] < monday + timedelta(7)]
        started = [e for e in events if e[2] and monday <= e[2] < monday + timedelta(7)]
        sunday = monday + timedelta(6)
        late = sum(r[9] for r in week)
        assert tuple(row) == (
            monday, len(week), late, round(100 * late / len(week), 1) if week else None, sum(r[6] or 0 for r in week),
            sum(r[8] in ("High", "Critical") for r in week), len(started), sum(e[5] or 0 for e in started),
            sum(1 for e in events if e[2] and e[2] <= sunday and (e[3] is None or e[3] > sunday)))
        monday += timedelta(7)
    assert monday > max(days) >= monday - timedelta(7)


def test_best_other_supplier(facts):
    (scored, scored_df), (orders, orders_df) = facts["scored"], facts["orders"]
    good = Counter((o[2], o[1]) for o in orders if o[1] and o[2] and o[3] == "Delivered" and o[4] == "Y")
    found = {r.po_id: r for r in monitoring.procurement_action_tracker(scored_df, orders_df).collect()}
    assert found.keys() == {r[0] for r in scored if r[8] in ("High", "Critical")}
    for po_id, supplier, product, *_ in scored:
        if po_id in found:
            backups = sorted((-n, s) for (p, s), n in good.items() if p == product and s != supplier)
            row = found[po_id]
            assert (row.backup_suppliers, row.backup_supplier_id) == (len(backups), backups[0][1] if backups else None)
            assert row.response_hours == {"High": 24, "Critical": 4}[row.risk_level]


def test_measures_by_dimension(spark, facts):
    (scored, scored_df), (events, events_df) = facts["scored"], facts["events"]
    suppliers = [("S1", "Steel"), ("S1", "Steel"), ("S1", None), ("S2", "Paper"), ("S4", "Glass"), (None, "Lost")]
    products, plants = [("P1", "High"), ("P2", None)], [("A", "North")]
    stock = [("P1", "A", "Y", 2024), ("P1", None, "y", 2023), ("P7", "A", "Y", None)]
    found = monitoring.bi_measures_by_dimension(
        scored_df, events_df, spark.createDataFrame(stock, "product_id string, plant_id string, is_shortage_risk string, fiscal_year int"),
        spark.createDataFrame(suppliers, "supplier_id string, category string"),
        spark.createDataFrame(products, "product_id string, criticality string"),
        spark.createDataFrame(plants, "plant_id string, plant_name string")).collect()

    def members(table, key):
        return {v for k, v in table if k == key and key} or {None}

    year = str
    expected = {}
    for dimension, of_order, of_event, of_stock in (
            ("category", lambda r: members(suppliers, r[1]), lambda e: members(suppliers, e[1]), None),
            ("criticality", lambda r: members(products, r[2]), None, lambda s: members(products, s[0])),
            ("plant", lambda r: members(plants, r[3]), None, lambda s: members(plants, s[1])),
            ("fiscal_year", lambda r: {r[5] and year(r[5])}, lambda e: {e[4] and year(e[4])}, lambda s: {s[3] and year(s[3])}),
            ("risk_level", lambda r: {r[8]}, None, None)):
        events_read = events + events[:5]  # repeats count
        every = {m for r in scored for m in of_order(r)} | {m for e in events_read if of_event for m in of_event(e)} \
            | {m for s in stock if of_stock for m in of_stock(s)}
        for m in every:
            own = [r for r in scored if m in of_order(r)]
            late = sum(r[9] for r in own)
            expected[dimension, m] = (
                len(own), late, 100 * late / len(own) if own else None, sum(r[8] in ("High", "Critical") for r in own),
                sum(r[6] or 0 for r in own), sum(e[5] or 0 for e in events_read if m in of_event(e)) if of_event else None,
                sum(s[2] == "Y" for s in stock if m in of_stock(s)) if of_stock else None)
    assert {(r.dimension, r.member): pytest.approx(tuple(r)[2:]) for r in found} == expected
    assert len(found) == len(expected)
