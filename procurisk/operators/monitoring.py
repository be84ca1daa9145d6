"""Reports for the people who follow orders week by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.functions.columns import count_if, equals, half_even, is_in, pct
from procurisk.operators.scoring import TIER_BOUNDS
from procurisk.sources.tables import distinct_rows

URGENT = {name: hours for name, order, _, _, hours in TIER_BOUNDS if order >= 3}
"""Hours within which someone must respond, for the risk levels that need it at once."""


def monday(day: str) -> Column:
    return F.date_trunc("week", F.col(day)).cast("date")


def weekly_risk_report(scored: DataFrame, disruptions: DataFrame) -> DataFrame:
    """Orders, late and high-risk orders, new and open disruptions for each week from the first to the last.

    A disruption adds one in the week it starts in and takes one off in the week it
    ends in, so the open ones are a running sum over weeks, however long they last.
    """
    orders = scored.filter("order_date is not null").groupBy(monday("order_date").alias("week_start")).agg(
        F.count("*").alias("orders"), F.sum("is_late").alias("late_orders"),
        F.sum("total_value_usd").alias("order_value"), count_if(is_in("risk_level", list(URGENT))).alias("high_risk_orders"))
    events = disruptions.dropDuplicates().filter("start_date is not null")
    started = events.groupBy(monday("start_date").alias("week_start")).agg(
        F.count("*").alias("disruptions_started"), F.sum("financial_loss_usd").alias("disruption_loss"))
    ended = events.filter("end_date is not null").groupBy(
        F.greatest(monday("start_date"), monday("end_date")).alias("week_start")).agg(F.count("*").alias("ended"))
    span = orders.select("week_start").union(started.select("week_start")).agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")).filter("first is not null")
    weeks = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    joined = weeks.join(orders, "week_start", "left").join(started, "week_start", "left").join(ended, "week_start", "left")
    filled = joined.na.fill(0)
    so_far = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)  # a row a week
    return filled.select(
        "week_start", "orders", "late_orders", half_even(pct(F.col("late_orders"), F.col("orders")), 1).alias("late_pct"),
        F.col("order_value").cast("decimal(38,2)").alias("order_value"), "high_risk_orders", "disruptions_started",
        F.col("disruption_loss").cast("decimal(38,2)").alias("disruption_loss"),
        F.sum(F.col("disruptions_started") - F.col("ended")).over(so_far).alias("open_disruptions"))


def procurement_action_tracker(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """High and critical orders with response time and the supplier that could take over.

    A backup is another supplier that has delivered the product on time, the best one
    the one that did so most often, ties to the lowest id.  The two best suppliers of
    each product are enough to know the best other one for every order.
    """
    proven = distinct_rows(orders).filter(
        "status = 'Delivered' and on_time_delivery = 'Y' and product_id is not null and supplier_id is not null")
    deliveries = proven.groupBy("product_id", "supplier_id").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("n"), "supplier_id"))
    best = deliveries.withColumn("place", place).filter("place <= 2").groupBy("product_id").agg(
        F.max(F.when(F.col("place") == 1, F.col("supplier_id"))).alias("best"),
        F.max(F.when(F.col("place") == 2, F.col("supplier_id"))).alias("second"))
    products = deliveries.groupBy("product_id").agg(F.count("*").alias("suppliers")).join(best, "product_id")
    own = deliveries.select("product_id", "supplier_id", F.lit(1).alias("own"))
    urgent = scored.filter(F.col("risk_level").isin(list(URGENT)))
    hours = F.create_map(*[F.lit(x) for pair in URGENT.items() for x in pair])
    is_best = F.coalesce(F.col("best") == F.col("supplier_id"), F.lit(False))
    return urgent.join(products, "product_id", "left").join(own, ["product_id", "supplier_id"], "left").select(
        "po_id", "supplier_id", "product_id", "plant_id", "order_date", "total_value_usd", "risk_score", "risk_level",
        hours[F.col("risk_level")].alias("response_hours"),
        (F.coalesce("suppliers", F.lit(0)) - F.coalesce("own", F.lit(0))).cast("long").alias("backup_suppliers"),
        F.when(is_best, F.col("second")).otherwise(F.col("best")).alias("backup_supplier_id"))


SLICES = {"category": ("supplier_id", "category"), "criticality": ("product_id", "criticality"),
          "plant": ("plant_id", "plant_name"), "fiscal_year": ("fiscal_year", None), "risk_level": ("risk_level", None)}
"""Each dimension with the column of the facts that leads to it, and the one of its table that names its members."""


def _per_dimension(fact: DataFrame, dimensions: list[str], members: dict[str, DataFrame], sums: dict[str, Column]) -> DataFrame:
    """Sums over a fact for each member of the dimensions.

    The fact is first added up for every id, in one pass for all dimensions, and only
    these totals meet the members.
    """
    keys = [F.col(SLICES[d][0]).cast("string").alias(d) for d in dimensions]
    wide = fact.select(*keys, *[c.alias(name) for name, c in sums.items()])
    sets = wide.groupingSets([[F.col(d)] for d in dimensions], *dimensions).agg(
        F.grouping_id().alias("set"), *[F.sum(name).alias(name) for name in sums])
    out = None
    for i, dimension in enumerate(dimensions):
        without = (1 << len(dimensions)) - 1 - (1 << len(dimensions) - 1 - i)  # a bit for every column that is not in the set
        own = sets.filter(F.col("set") == without).select(F.col(dimension).alias("id"), *sums)
        if dimension in members:
            own = own.join(members[dimension], "id", "left")
        else:
            own = own.withColumn("member", F.col("id"))
        own = own.groupBy("member").agg(*[F.sum(name).alias(name) for name in sums]).select(
            F.lit(dimension).alias("dimension"), "member", *sums)
        out = own if out is None else out.union(own)
    return out


def bi_measures_by_dimension(scored: DataFrame, disruptions: DataFrame, inventory: DataFrame, suppliers: DataFrame,
                             products: DataFrame, plants: DataFrame) -> DataFrame:
    """The dashboard measures for every supplier category, product criticality, plant, fiscal year and risk level.

    Rows without a known id or value fall under the NULL member.  If an id has several
    values, its rows count under each.  Measures that a dimension doesn't slice are NULL.
    """
    members = {d: table.filter(F.col(SLICES[d][0]).isNotNull()).select(
        F.col(SLICES[d][0]).alias("id"), F.col(SLICES[d][1]).alias("member")).distinct()
        for d, table in (("category", suppliers), ("criticality", products), ("plant", plants))}
    one = F.lit(1).cast("long")
    facts = [
        _per_dimension(scored, list(SLICES), members, {
            "total_orders": one, "late_orders": F.col("is_late").cast("long"),
            "high_risk_orders": is_in("risk_level", list(URGENT)).cast("long"), "total_po_value": F.col("total_value_usd")}),
        _per_dimension(disruptions, ["category", "fiscal_year"], members, {"disruption_loss": F.col("financial_loss_usd")}),
        _per_dimension(inventory, ["criticality", "plant", "fiscal_year"], members, {
            "shortage_lines": equals("is_shortage_risk", "Y").cast("long")})]
    rows = facts[0].unionByName(facts[1], allowMissingColumns=True).unionByName(facts[2], allowMissingColumns=True)
    measures = ["total_orders", "late_orders", "high_risk_orders", "total_po_value", "disruption_loss", "shortage_lines"]
    total = rows.groupBy("dimension", "member").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    sliced = {"disruption_loss": ["category", "fiscal_year"], "shortage_lines": ["criticality", "plant", "fiscal_year"]}
    for measure, dimensions in sliced.items():
        total = total.withColumn(measure, F.when(F.col("dimension").isin(dimensions), F.col(measure)))
    money = {m: F.col(m).cast("decimal(38,2)").alias(m) for m in ("total_po_value", "disruption_loss")}
    return total.select("dimension", "member", "total_orders", "late_orders",
                        pct(F.col("late_orders"), F.col("total_orders")).alias("late_rate_pct"), "high_risk_orders",
                        money["total_po_value"], money["disruption_loss"], "shortage_lines")
