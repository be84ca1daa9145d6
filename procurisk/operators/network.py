"""Supplier dependency network: bottlenecks, hubs, dependency walks and reach.

An edge says its source supplier depends on its target.  Walks are built one
hop at a time as joins of the current walks (keyed by their last node) with
the edge list (keyed by source); the hop bound keeps the number of rounds
fixed.  Reachability iterates a frontier until no new supplier is reached,
checkpointing each round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.columns import count_if, equals, millions, where_equals
from procurisk.session import cut_lineage
from procurisk.sources.tables import distinct_rows

SUPPLIER_KEYS = ["supplier_id", "supplier_name", "continent", "tier", "risk_band"]


def network_bottlenecks(suppliers: DataFrame, network: DataFrame, k: int = 20) -> DataFrame:
    """Suppliers most depended on: incoming edges, critical-path edges and inflow."""
    g = (network.join(suppliers, network["target_supplier_id"] == suppliers["supplier_id"], "inner")
         .groupBy(*SUPPLIER_KEYS)
         .agg(F.count(F.lit(1)).alias("times_depended_on"),
              count_if(equals("is_critical_path", "Y")).alias("critical_path_count"),
              F.sum("annual_flow_usd").alias("_flow")))
    out = g.select(*SUPPLIER_KEYS, "times_depended_on", "critical_path_count",
                   millions("_flow", 2).alias("total_inflow_usd_m"))
    return out.orderBy(F.col("times_depended_on").desc(),
                       *[F.col(c).asc_nulls_last() for c in SUPPLIER_KEYS]).limit(k)


def network_hubs(suppliers: DataFrame, network: DataFrame, k: int = 15) -> DataFrame:
    """Suppliers with the most links in either direction, with total flow."""
    out_deg = (network.filter(F.col("source_supplier_id").isNotNull())
               .groupBy(F.col("source_supplier_id").alias("supplier_id"))
               .agg(F.count(F.lit(1)).alias("_out"), F.sum("annual_flow_usd").alias("_out_flow")))
    in_deg = (network.filter(F.col("target_supplier_id").isNotNull())
              .groupBy(F.col("target_supplier_id").alias("supplier_id"))
              .agg(F.count(F.lit(1)).alias("_in"), F.sum("annual_flow_usd").alias("_in_flow")))
    j = suppliers.join(out_deg, "supplier_id", "left").join(in_deg, "supplier_id", "left")
    zero = F.lit(0).cast("decimal(28,2)")
    out = j.select(
        *SUPPLIER_KEYS,
        F.coalesce("_out", F.lit(0)).cast("bigint").alias("outgoing_links"),
        F.coalesce("_in", F.lit(0)).cast("bigint").alias("incoming_links"),
        (F.coalesce("_out", F.lit(0)) + F.coalesce("_in", F.lit(0))).cast("bigint").alias("total_degree"),
        millions(F.coalesce("_out_flow", zero) + F.coalesce("_in_flow", zero), 2)
        .alias("total_flow_usd_m"))
    return out.orderBy(F.col("total_degree").desc(),
                       *[F.col(c).asc_nulls_last() for c in SUPPLIER_KEYS]).limit(k)


def _edges(network: DataFrame) -> DataFrame:
    return network.select(F.col("source_supplier_id").alias("_src"),
                          F.col("target_supplier_id").alias("_dst"),
                          F.col("dependency_type").alias("_type"),
                          F.col("annual_flow_usd").alias("_flow"),
                          F.col("is_critical_path").alias("_crit"))


def dependency_chains(network: DataFrame, max_hops: int = 4) -> DataFrame:
    """Walks of up to ``max_hops`` hops that start on a critical-path edge.

    The path text starts with the root and appends each later hop's target;
    the first target is not written, and a target is refused only when it
    already occurs in the path text as a substring.
    """
    edges = _edges(network)
    walk = edges.filter(where_equals("_crit", "Y")).select(
        F.col("_src").alias("root"), F.lit(1).alias("hop"), F.col("_src").alias("path"),
        F.col("_dst").alias("end_node"), F.col("_type").alias("dependency_type"),
        F.col("_flow").alias("flow"))
    hops = [walk]
    for h in range(2, max_hops + 1):
        nxt = (walk.join(edges, walk["end_node"] == edges["_src"], "inner")
               .filter(~F.col("path").contains(F.col("_dst")))
               .select("root", F.lit(h).alias("hop"),
                       F.concat(F.col("path"), F.lit(" -> "), F.col("_dst")).alias("path"),
                       F.col("_dst").alias("end_node"), F.col("_type").alias("dependency_type"),
                       F.col("_flow").alias("flow")))
        hops.append(nxt)
        walk = nxt
    out = hops[0]
    for frame in hops[1:]:
        out = out.unionByName(frame)
    return out.select("root", F.col("hop").cast("int"), "path", "end_node", "dependency_type",
                      millions("flow", 2).alias("flow_usd_m"))


def dependency_chains_full_path(network: DataFrame, max_hops: int = 4) -> DataFrame:
    """Walks from a critical-path edge that keep every node and never revisit a supplier."""
    edges = _edges(network).filter(F.col("_src").isNotNull() & F.col("_dst").isNotNull())
    walk = edges.filter(where_equals("_crit", "Y") & (F.col("_src") != F.col("_dst"))).select(
        F.lit(1).alias("hop"), F.array("_src", "_dst").alias("nodes"),
        F.col("_dst").alias("end_node"), F.col("_type").alias("dependency_type"),
        F.col("_flow").alias("flow"))
    hops = [walk]
    for h in range(2, max_hops + 1):
        nxt = (walk.join(edges, walk["end_node"] == edges["_src"], "inner")
               .filter(~F.array_contains(F.col("nodes"), F.col("_dst")))
               .select(F.lit(h).alias("hop"),
                       F.concat(F.col("nodes"), F.array(F.col("_dst"))).alias("nodes"),
                       F.col("_dst").alias("end_node"), F.col("_type").alias("dependency_type"),
                       F.col("_flow").alias("flow")))
        hops.append(nxt)
        walk = nxt
    out = hops[0]
    for frame in hops[1:]:
        out = out.unionByName(frame)
    return out.select(F.element_at("nodes", 1).alias("root"), F.col("hop").cast("int"),
                      "nodes", F.array_join("nodes", " -> ").alias("path"), "end_node",
                      "dependency_type", millions("flow", 2).alias("flow_usd_m"))


def dependency_reach(network: DataFrame) -> DataFrame:
    """Suppliers reachable along critical-path edges at any depth, and the farthest hop count.

    Breadth-first expansion per source: each round joins the newest frontier
    with the distinct critical edges and keeps only (source, supplier) pairs
    not reached before, so every pair is produced once at its fewest hops.
    """
    steps = (network.filter(where_equals("is_critical_path", "Y")
                            & F.col("source_supplier_id").isNotNull()
                            & F.col("target_supplier_id").isNotNull())
             .select(F.col("source_supplier_id").alias("_a"), F.col("target_supplier_id").alias("_b"))
             .distinct())
    steps = cut_lineage(steps)
    sources = steps.select(F.col("_a").alias("supplier_id")).distinct()
    frontier = (steps.filter(F.col("_a") != F.col("_b"))
                .select(F.col("_a").alias("src"), F.col("_b").alias("node"), F.lit(1).alias("dist")))
    frontier = cut_lineage(frontier)
    reached = frontier
    rounds = 1
    while not frontier.isEmpty():
        nxt = (frontier.join(steps, frontier["node"] == steps["_a"], "inner")
               .select("src", F.col("_b").alias("node"))
               .filter(F.col("node") != F.col("src")).distinct()
               .join(reached.select("src", "node"), ["src", "node"], "left_anti")
               .withColumn("dist", F.lit(rounds + 1)))
        frontier = cut_lineage(nxt)
        reached = cut_lineage(reached.unionByName(frontier))
        rounds += 1
    per = reached.groupBy(F.col("src").alias("supplier_id")).agg(
        F.count(F.lit(1)).alias("reachable"), F.max("dist").alias("max_hops"))
    return sources.join(per, "supplier_id", "left").select(
        "supplier_id", F.coalesce("reachable", F.lit(0)).cast("bigint").alias("reachable"),
        F.coalesce("max_hops", F.lit(0)).cast("int").alias("max_hops"))


def disruption_ripple(disruptions: DataFrame, network: DataFrame, orders: DataFrame) -> DataFrame:
    """Suppliers that a severe open disruption reaches along critical dependencies, with distance and orders at stake.

    The search starts at all hit suppliers at once and goes against the edges, from
    who is depended on to who depends, so it holds one distance for each supplier.
    """
    hit = disruptions.filter("is_resolved = 'N' and severity in ('High', 'Critical') and supplier_id is not null")
    depends = cut_lineage(network.filter("is_critical_path = 'Y' and source_supplier_id is not null").select(
        F.col("source_supplier_id").alias("dependent"), F.col("target_supplier_id").alias("supplier_id")).distinct())
    newest = cut_lineage(hit.select("supplier_id").distinct().withColumn("hops", F.lit(0)))
    reached = newest
    while not newest.isEmpty():
        following = newest.join(depends, "supplier_id").select(F.col("dependent").alias("supplier_id"), F.col("hops") + 1)
        newest = cut_lineage(following.distinct().join(reached, "supplier_id", "left_anti").toDF("supplier_id", "hops"))
        reached = reached.union(newest)
    value = distinct_rows(orders).groupBy("supplier_id").agg(F.count("*").alias("orders"), F.sum("total_value_usd").alias("value"))
    return reached.join(value, "supplier_id", "left").select(
        "supplier_id", "hops", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("order_value"))
