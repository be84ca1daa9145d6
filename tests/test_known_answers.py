"""Analyses over one small set of made-up tables, with answers worked out by hand."""

from decimal import Decimal as D

import pytest

from procurisk.plans import reports

from .test_cases import frame

PLANTS = [("PL1", "North", "Freedonia", "Europe"), ("PL2", "South", "Sylvania", "Asia")]
SUPPLIERS = [("S1", "Acme", "Europe", "Tier 1", "Metals", 10), ("S2", "Acme", "Europe", "Tier 1", "Metals", 20),
             ("S3", "Zeta", "Asia", "Tier 2", "Paper", None)]
PRODUCTS = [("P1", "Bolt", "Parts", "High"), ("P2", "Nut", "Parts", None)]
ORDERS = [("O1", "S1", "P1", "Delivered", D("1000000.00"), D("1.00"), "Y", 5), ("O2", "S1", "P1", "Delayed", D("2005000.00"), D("2.00"), "N", 2),
          ("O3", "S2", "P2", "Delayed", D("500000.00"), None, "N", 4), ("O5", "S1", "P2", "Delayed", None, None, "n", 1),
          ("O6", "S1", "P2", "Delayed", None, None, None, 3), ("O7", "S1", "P2", "delayed", None, None, None, 4),
          *[("O4", "S3", "P1", "Delivered", None, D("3.00"), "Y", 0)] * 2]
SCORES = [("S1", 2024, D("90.00"), D("80.00"), None, D("70.10"), 1), ("S1", 2024, D("90.01"), D("81.00"), None, D("70.20"), 2),
          ("S2", 2024, D("59.99"), D("1.00"), D("2.00"), D("3.00"), None), ("S2", 2023, D("99.00"), D("9.00"), None, None, 5),
          ("S3", 2024, None, None, None, D("4.00"), 0)]
EVENTS = [("D1", "S1", "Port Strike", "High", 3, 1, D("1000000.00"), "N", "Y"), ("D2", "S1", "Port Strike", "High", 4, 1, None, "Y", "n"),
          ("D3", "S3", "port strike", None, None, None, D("2000.50"), "N", "Y")]
STOCK = [("I1", "PL1", "P1", 5, 10, 6, D("3.5"), "Y"), ("I2", "PL1", "P1", 8, 10, 6, D("2.0"), "y"),
         ("I3", "PL2", "P2", 20, 10, 5, None, "Y"), ("I4", "PL1", "P1", None, 10, 1, D("1.0"), "N")]

TABLES = {
    "dim_plants": ("plant_id plant_name country_name continent", PLANTS),
    "dim_suppliers": ("supplier_id supplier_name continent tier category lead_time_days", SUPPLIERS),
    "dim_products": ("product_id product_name product_category criticality", PRODUCTS),
    "fact_purchase_orders": ("po_id supplier_id product_id status total_value_usd defect_rate_pct on_time_delivery delay_days", ORDERS),
    "fact_supplier_scorecard": ("supplier_id fiscal_year composite_score otd_score quality_score cost_score incidents_reported", SCORES),
    "fact_disruptions": ("disruption_id supplier_id disruption_type severity duration_days fiscal_month financial_loss_usd is_resolved "
                         "alternative_supplier_activated", EVENTS),
    "fact_inventory_buffer": ("inventory_id plant_id product_id current_stock reorder_point safety_stock days_of_stock is_shortage_risk", STOCK)}

CRITICAL, WARNING = "CRITICAL — below safety stock", "WARNING — below reorder point"
EXPECTED = {
    "supplier_delivery_by_year": [("Acme", "Europe", "Tier 1", None, 6, 1, 16.7, 1.5, 3.51, 4), ("Zeta", "Asia", "Tier 2", None, 2, 2, 100.0, 3.0, None, 0)],
    "top_suppliers_by_continent": [("Acme", "Europe", "Tier 1", "Metals", 3.51, 1), ("Zeta", "Asia", "Tier 2", "Paper", None, 1)],
    "supplier_scorecard_ranking": [
        ("S3", "Zeta", "Asia", "Tier 2", "Paper", None, None, None, 4.0, 0, 1, "At Risk"),
        ("S1", "Acme", "Europe", "Tier 1", "Metals", 90.01, 80.5, None, 70.15, 3, 2, "Preferred"),
        ("S2", "Acme", "Europe", "Tier 1", "Metals", 59.99, 1.0, 2.0, 3.0, None, 3, "At Risk")],
    "disruption_loss_by_type_severity": [("Port Strike", "High", 2, 3.5, 1.0, 1000000.0, 1, 1), ("port strike", None, 1, None, 0.0, 2001.0, 1, 1)],
    "disruption_month_heatmap": [(1, 0, 2, 0, 0, 0, 0, 0, 2), (None, 0, 0, 0, 0, 0, 0, 0, 1)],
    "delay_zscore_anomalies": [("O1", "S1", "Acme", "Europe", None, 5, 2.0, 3.0, D("1000000.00"))],
    "geographic_concentration": [("Europe", 2, 6.51, 100.0, 10, 5.0, 10.9), ("Asia", 1, None, None, 2, 0.0, None)],
    "plant_inventory_health": [("North", "Freedonia", 3, 1, 2, 2.2), ("South", "Sylvania", 1, 1, 0, None)],
    "shortage_by_criticality": [("North", "Europe", "Parts", "High", 1, 3, 33.3, 2.2, D("1.0")), ("South", "Asia", "Parts", None, 1, 1, 100.0, None, None)],
    "replenishment_list": [
        (line, "North", "Bolt", "High", stock, 10, 6, stock - 6, days, po, name, lead, label)
        for line, stock, days, label in (("I1", 5, D("3.5"), CRITICAL), ("I2", 8, D("2.0"), WARNING))
        for po, name, lead in (("O1", "Acme", 10), ("O4", "Zeta", None), ("O4", "Zeta", None))],
    "inventory_bottlenecks": [("I2", "North", "Bolt", "High", 8, 10, 6, D("2.0"), "y", -2), ("I1", "North", "Bolt", "High", 5, 10, 6, D("3.5"), "Y", -5),
                              ("I3", "South", "Nut", None, 20, 10, 5, None, "Y", 10)]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, (columns, rows) in TABLES.items():
        frame(spark, name, [dict(zip(columns.split(), row)) for row in rows]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_known_answer(spark, folder, name):
    found = getattr(reports, name)(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(EXPECTED[name], key=repr)
