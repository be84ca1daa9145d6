"""Order exports of other systems, in which every value is a text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.parsing import read_amount, read_date, read_integer, without_blanks
from procurisk.sources.schemas import TABLES

EXPORT_COLUMNS = {
    "PoID": "po_id", "SupplierID": "supplier_id", "ProductID": "product_id", "PlantID": "plant_id",
    "OrderDate": "order_date", "ScheduledDelivery": "scheduled_delivery", "ActualDelivery": "actual_delivery",
    "DelayDays": "delay_days", "QuantityOrdered": "quantity_ordered", "UnitPriceUSD": "unit_price_usd",
    "TotalValueUSD": "total_value_usd", "Status": "status", "OnTimeDelivery": "on_time_delivery"}
"""Headings of the export and the order columns that they become."""


def convert_order_export(lines: DataFrame) -> DataFrame:
    """Export lines with the names and types of the order table.

    Blank values become NULL, texts stay as they are.  ``unreadable`` lists the columns
    whose text is no value of their type; these are NULL.
    """
    types = {c.name: c.dtype for c in TABLES["fact_purchase_orders"].columns}
    read = {"date": read_date, "int": read_integer}
    columns, unreadable = [], {}
    for heading, name in EXPORT_COLUMNS.items():
        text = F.when(without_blanks(F.col(heading)).isNotNull(), F.col(heading))
        if types[name] == "string":
            columns.append(text.alias(name))
            continue
        value = read[types[name]](text) if types[name] in read else read_amount(text, types[name])
        columns.append(value.alias(name))
        unreadable[name] = F.when(text.isNotNull() & value.isNull(), F.lit(name))
    failed = F.array_compact(F.array(*[unreadable[name] for name in sorted(unreadable)]))
    return lines.select("line_id", *columns, failed.alias("unreadable"))
