"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.llm.storage import materialize


def _nearer_minimum(pairs: DataFrame) -> DataFrame:
    """Every pair (a, b) with the least node that ``a`` is linked to, itself included, as ``m``."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (longs a, b); component is the least node reachable.

    Alternates two steps until the edges no longer change: link every larger
    neighbour of a node, then every smaller one, to the least of them.  Each
    step keeps the components and the number of steps grows with the logarithm
    of their size.  Repeated edges and self-loops are harmless; no edges give
    no rows.
    """
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = _nearer_minimum(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smaller = _nearer_minimum(larger)
        edges = materialize(smaller.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(smaller.select("a", "m")).filter("a <> b").distinct(), "edges")
