"""Declared schema of the eight procurement tables.

One place holds every column's type, declared width, NOT NULL status and
default, and the keys, foreign keys and CHECK rules the schema declares.  The
loader conforms raw input to these types, and the quality audit counts rows
that break the rules (Spark does not enforce them on file tables).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str                 # Spark SQL type name
    width: int | None = None   # declared maximum length of a string column
    nullable: bool = False     # only three columns are declared nullable
    default: object = None     # declared default, supplied when the column is absent


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = ()    # (column, parent table)
    checks: tuple[tuple[str, str], ...] = field(default=())  # (columns, SQL predicate)

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def spark_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, T._parse_datatype_string(c.dtype), True) for c in self.columns
        ])


def _c(name, dtype, width=None, nullable=False, default=None):
    return Column(name, dtype, width, nullable, default)


DIM_SUPPLIERS = Table(
    "dim_suppliers",
    (
        _c("supplier_id", "string", 10),
        _c("supplier_name", "string", 120),
        _c("country_code", "string", 2),
        _c("country_name", "string", 60),
        _c("continent", "string", 20),
        _c("category", "string", 40),
        _c("tier", "string", 10),
        _c("established_year", "int"),
        _c("annual_capacity_usd", "decimal(18,2)"),
        _c("lead_time_days", "int"),
        _c("min_order_qty", "int"),
        _c("risk_band", "string", 10),
        _c("is_sole_source", "string", 1, default="N"),
        _c("certifications", "string", 60, nullable=True),
    ),
    checks=(
        ("tier", "tier IN ('Tier 1', 'Tier 2', 'Tier 3')"),
        ("risk_band", "risk_band IN ('Low', 'Medium', 'High')"),
        ("is_sole_source", "is_sole_source IN ('Y', 'N')"),
    ),
)

DIM_PRODUCTS = Table(
    "dim_products",
    (
        _c("product_id", "string", 10),
        _c("product_name", "string", 100),
        _c("product_category", "string", 60),
        _c("criticality", "string", 10),
        _c("bom_components", "int"),
        _c("unit_cost_usd", "decimal(12,2)"),
    ),
    checks=(("criticality", "criticality IN ('Critical', 'High', 'Medium', 'Low')"),),
)

DIM_PLANTS = Table(
    "dim_plants",
    (
        _c("plant_id", "string", 10),
        _c("plant_name", "string", 80),
        _c("country_code", "string", 2),
        _c("country_name", "string", 60),
        _c("continent", "string", 20),
        _c("headcount", "int"),
        _c("annual_output_usd", "decimal(18,2)"),
    ),
)

FACT_PURCHASE_ORDERS = Table(
    "fact_purchase_orders",
    (
        _c("po_id", "string", 12),
        _c("supplier_id", "string", 10),
        _c("product_id", "string", 10),
        _c("plant_id", "string", 10),
        _c("order_date", "date"),
        _c("fiscal_year", "int"),
        _c("fiscal_month", "int"),
        _c("scheduled_delivery", "date"),
        _c("actual_delivery", "date", nullable=True),
        _c("delay_days", "int", default=0),
        _c("quantity_ordered", "int"),
        _c("unit_price_usd", "decimal(12,2)"),
        _c("total_value_usd", "decimal(18,2)"),
        _c("status", "string", 20),
        _c("defect_rate_pct", "decimal(5,2)", default=0),
        _c("on_time_delivery", "string", 1, default="Y"),
    ),
    foreign_keys=(("supplier_id", "dim_suppliers"), ("product_id", "dim_products"),
                  ("plant_id", "dim_plants")),
    checks=(
        ("status", "status IN ('Delivered', 'Delayed', 'Cancelled', 'In Transit', 'Partial')"),
        ("on_time_delivery", "on_time_delivery IN ('Y', 'N')"),
        ("defect_rate_pct", "defect_rate_pct >= 0 AND defect_rate_pct <= 100"),
    ),
)

FACT_SUPPLIER_SCORECARD = Table(
    "fact_supplier_scorecard",
    (
        _c("score_id", "string", 12),
        _c("supplier_id", "string", 10),
        _c("fiscal_year", "int"),
        _c("quarter", "int"),
        _c("otd_score", "decimal(5,2)"),
        _c("quality_score", "decimal(5,2)"),
        _c("cost_score", "decimal(5,2)"),
        _c("responsiveness_score", "decimal(5,2)"),
        _c("sustainability_score", "decimal(5,2)"),
        _c("composite_score", "decimal(5,2)"),
        _c("incidents_reported", "int", default=0),
    ),
    unique=(("supplier_id", "fiscal_year", "quarter"),),
    foreign_keys=(("supplier_id", "dim_suppliers"),),
    checks=(
        ("quarter", "quarter BETWEEN 1 AND 4"),
        ("otd_score,quality_score",
         "otd_score BETWEEN 0 AND 100 AND quality_score BETWEEN 0 AND 100"),
    ),
)

FACT_DISRUPTIONS = Table(
    "fact_disruptions",
    (
        _c("disruption_id", "string", 10),
        _c("supplier_id", "string", 10),
        _c("disruption_type", "string", 40),
        _c("severity", "string", 10),
        _c("start_date", "date"),
        _c("end_date", "date", nullable=True),
        _c("duration_days", "int"),
        _c("fiscal_year", "int"),
        _c("fiscal_month", "int"),
        _c("financial_loss_usd", "decimal(18,2)", default=0),
        _c("is_resolved", "string", 1, default="N"),
        _c("alternative_supplier_activated", "string", 1, default="N"),
    ),
    foreign_keys=(("supplier_id", "dim_suppliers"),),
    checks=(
        ("severity", "severity IN ('Low', 'Medium', 'High', 'Critical')"),
        ("is_resolved", "is_resolved IN ('Y', 'N')"),
        ("alternative_supplier_activated", "alternative_supplier_activated IN ('Y', 'N')"),
    ),
)

FACT_INVENTORY_BUFFER = Table(
    "fact_inventory_buffer",
    (
        _c("inventory_id", "string", 10),
        _c("plant_id", "string", 10),
        _c("product_id", "string", 10),
        _c("current_stock", "int", default=0),
        _c("reorder_point", "int"),
        _c("safety_stock", "int"),
        _c("days_of_stock", "decimal(6,1)"),
        _c("is_shortage_risk", "string", 1, default="N"),
        _c("fiscal_year", "int"),
    ),
    unique=(("plant_id", "product_id", "fiscal_year"),),
    foreign_keys=(("plant_id", "dim_plants"), ("product_id", "dim_products")),
    checks=(
        ("current_stock", "current_stock >= 0"),
        ("days_of_stock", "days_of_stock >= 0"),
        ("is_shortage_risk", "is_shortage_risk IN ('Y', 'N')"),
    ),
)

FACT_SUPPLIER_NETWORK = Table(
    "fact_supplier_network",
    (
        _c("edge_id", "string", 10),
        _c("source_supplier_id", "string", 10),
        _c("target_supplier_id", "string", 10),
        _c("dependency_type", "string", 30),
        _c("annual_flow_usd", "decimal(18,2)"),
        _c("is_critical_path", "string", 1, default="N"),
    ),
    foreign_keys=(("source_supplier_id", "dim_suppliers"), ("target_supplier_id", "dim_suppliers")),
    checks=(
        ("source_supplier_id,target_supplier_id", "source_supplier_id <> target_supplier_id"),
        ("is_critical_path", "is_critical_path IN ('Y', 'N')"),
    ),
)

# Load order: dimensions first, then facts.
ALL_TABLES: tuple[Table, ...] = (
    DIM_PLANTS, DIM_SUPPLIERS, DIM_PRODUCTS, FACT_PURCHASE_ORDERS,
    FACT_SUPPLIER_SCORECARD, FACT_DISRUPTIONS, FACT_INVENTORY_BUFFER, FACT_SUPPLIER_NETWORK,
)
TABLES: dict[str, Table] = {t.name: t for t in ALL_TABLES}
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Business vocabularies used by several analyses.
SEVERITIES = ("Low", "Medium", "High", "Critical")
RISK_BANDS = ("Low", "Medium", "High")
RISK_LEVELS = ("Low", "Medium", "High", "Critical")
