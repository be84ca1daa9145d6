"""Reading, repairing and counting the values of text columns."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from procurisk.functions import parsing
from procurisk.operators import values
from procurisk.plans import jobs
from procurisk.sources.exports import EXPORT_COLUMNS, convert_order_export


def test_texts_are_read_strictly(spark):
    cases = {
        parsing.read_date: {"2025-01-31": date(2025, 1, 31), " 2024-02-29\t": date(2024, 2, 29), "2025-02-30": None, "2025-1-31": None,
                            "2025-01-31x": None, "31.01.2025": None, "2025-01-31 00:00": None, "٢٠٢٥-٠١-٠١": None},
        parsing.read_integer: {"1250": 1250, "1,250": 1250, "-3": -3, "\n007 ": 7, "12,50": None, "1,2500": None, "+3": None, "3 pcs": None,
                               "2147483647": 2147483647, "2147483648": None, "1.0": None, "- 3": None, "1,250,000": 1250000},
        parsing.read_amount: {"1250.00": 1250, "$1,250.00": 1250, "USD 1,250.5": Decimal("1250.5"), "-$12.50": Decimal("-12.5"),
                              "USD\t 7": 7, "$ 7": 7, "$-7": None, "usd 7": None, "1.250,00": None, "7.": None, ".5": None, "1.234": None,
                              "1e3": None, "5 of 10": None, "n/a 7": None, "12,50": None, "9" * 16: int("9" * 16), "9" * 17: None}}
    for read, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in [*texts, "", " \t", None]], "text string")
        found = {r.text: r.value for r in rows.select("text", read(F.col("text")).alias("value")).collect()}
        assert found == {**texts, "": None, " \t": None, None: None}


def test_export_lines_name_their_unreadable_columns(spark):
    good = ("PO1", " S1 ", "", "\t", "2025-01-05", " ", None, "1", "2,000", "$3", "USD 6,000.00", " late", "N")
    bad = ("PO1", "S1", "P1", "L1", "soon", "2025-13-01", "x", "1.5", "many", "99999999999.00", "?", "?", "?")
    rows = spark.createDataFrame([(1, *good), (2, *bad)], "line_id long, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS))
    first, second = convert_order_export(rows).orderBy("line_id").collect()
    assert tuple(first) == (1, "PO1", " S1 ", None, None, date(2025, 1, 5), None, None, 1, 2000, 3, 6000, " late", "N", [])
    assert second.unreadable == ["actual_delivery", "delay_days", "order_date", "quantity_ordered", "scheduled_delivery",
                                 "total_value_usd", "unit_price_usd"]
    assert (second.status, second.order_date, second.unit_price_usd) == ("?", None, None)


def test_export_job_sets_lines_aside(spark, odd, tmp_path):
    converted = jobs.convert_order_export(spark, odd, str(tmp_path))
    aside = spark.read.parquet(str(tmp_path / "set_aside"))
    assert 0 < aside.count() == converted.filter("size(unreadable) > 0").count() < converted.count()


def test_summaries_keep_every_frequent_value():
    draw = random.Random(1)
    rows = [str(int(draw.paretovariate(0.4))) for _ in range(20_000)]
    summary = {}
    for start in range(0, len(rows), 700):
        summary = values.add_to_summary(summary, Counter(rows[start:start + 700]), counters=50)
    assert len(summary) <= 50
    for value, n in Counter(rows).items():
        assert n - len(rows) / 51 <= summary.get(value, 0) <= n


def test_frequent_values_are_exact(spark, monkeypatch):
    monkeypatch.setattr(values, "COUNTERS", 150)
    draw = random.Random(2)
    rows = [(draw.choice([None, "", " ", "a", "A", "é", "é"]), f"v{int(draw.paretovariate(0.5))}", i) for i in range(3000)]
    rows += [("exactly one in a hundred", "x", 0)] * 30 + [(None, None, 0)] * -(-len(rows) // 99 - 31)
    table = spark.createDataFrame(rows, "first string, second string, number int").repartition(7)
    expected = {(c, v, n) for i, c in enumerate(("first", "second")) for v, n in Counter(r[i] for r in rows).items()
                if v is not None and 100 * n > len(rows)}
    assert set(map(tuple, values.frequent_values(table).collect())) == expected
    assert values.frequent_values(table.limit(0)).count() == 0


def test_misspelt_values_get_the_nearest_allowed_one(spark):
    cases = {("fact_purchase_orders", "status"): {"DELAYD ": "Delayed", "in  transit": "In Transit", "Unknown": None, "Delivred": "Delivered"},
             ("dim_suppliers", "tier"): {"Tier 4": None, "tier  1": "Tier 1", "Tier1": "Tier 1"},
             ("fact_disruptions", "is_resolved"): {"n": "N", "yes": None, "": None, " Y": "Y"}}
    allowed = values.allowed_values()
    assert len(allowed) == 11
    for column, texts in cases.items():
        rows = spark.createDataFrame([(t,) for t in texts], "text string")
        found = rows.select("text", values.nearest_allowed(F.col("text"), allowed[column]).alias("value"))
        assert dict(map(tuple, found.collect())) == texts


def test_repaired_tables_change_only_what_has_a_repair(spark, odd, tmp_path):
    listed = jobs.domain_repairs(spark, odd, str(tmp_path)).collect()
    assert any(r.repaired_value for r in listed)
    for (table, column), allowed in values.allowed_values().items():
        before = Counter(r[0] for r in spark.read.parquet(f"{odd}/{table}.parquet").select(column).collect())
        for r in listed:
            if (r.table_name, r.column_name) == (table, column):
                assert before.pop(r.value) == r.occurrences
                before[r.repaired_value or r.value] += r.occurrences
        assert before == Counter(r[0] for r in spark.read.parquet(str(tmp_path / f"{table}.parquet")).select(column).collect())
