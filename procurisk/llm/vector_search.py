"""Exact top-k search by inner product with a pivot-distance index.

Vectors are lifted by one coordinate that gives them all the same length; the
largest inner product with a query is then the smallest distance to it.  Each
vector is keyed by its nearest pivot and its distance from it, and the vectors of
a pivot are sorted by distance and cut into rings.  The triangle inequality bounds
how near a ring can come to a query: no nearer than the difference between the
ring's and the query's distance from the pivot.

A first pass searches each query's nearest rings and yields a score that its k-th
best must reach; a second pass opens only the rings whose bound still allows it.
Rings hold a bounded number of vectors and queries travel in bounded groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.llm.storage import materialize

PIVOTS = 64
PIVOT_SAMPLE = 4096
"""Vectors that the pivots are chosen from, at most."""
RING_ROWS = 2048
QUERY_ROWS = 512
"""Queries (about) that meet a ring at once."""


def choose_pivots(rows: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Rows far from each other: each next one is the farthest from those chosen before."""
    chosen = [0]
    gap = np.linalg.norm(rows - rows[0], axis=1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(np.argmax(gap)))
        gap = np.minimum(gap, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
    return rows[chosen]


def matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def lift(rows: np.ndarray, square: float) -> np.ndarray:
    """One more coordinate that brings the squared length of each row up to ``square``."""
    missing = np.maximum(square - (rows.astype(float) ** 2).sum(1), 0)
    return np.column_stack((rows, np.sqrt(missing)))


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(rows - p, axis=1) for p in pivots])


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact for 64-bit results; in floating point wherever that is exact too."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64) if largest < 2**53 else queries @ rows.T


def build_index(vectors: DataFrame, dim: int, pivots: np.ndarray, square: float) -> DataFrame:
    """(vec_id, vector, pivot, distance, ring): rings follow each other by pivot and distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = pivot_distances(lift(matrix(batch.column("vector"), dim), square), pivots)
            nearest = np.argmin(distance, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(distance[np.arange(len(nearest)), nearest])],
                ["vec_id", "vector", "pivot", "distance"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring, filled, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            rings = []
            for pivot in batch.column("pivot").to_pylist():
                if filled == RING_ROWS or pivot != last:
                    ring, filled, last = ring + 1, 0, pivot
                filled += 1
                rings.append(ring)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rings, pa.int64())],
                                             [*batch.schema.names, "ring"])

    columns = "vec_id long, vector array<long>, pivot int, distance double"
    keyed = vectors.mapInArrow(assign, columns).repartitionByRange("pivot", "distance", "vec_id")
    return materialize(keyed.sortWithinPartitions("pivot", "distance", "vec_id").mapInArrow(
        number, columns + ", ring long"), "vector-index")


def search_rings(visits: DataFrame, queries: DataFrame, index: DataFrame, dim: int, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) of each ring that a query visits, without the query's own vector.

    ``visits`` has (query_id, ring).  A group is one ring with a part of its queries.
    """
    parts = F.lit(max(1, -(-queries.count() // QUERY_ROWS)))
    visiting = visits.join(queries.select("query_id", "vector"), "query_id").withColumn(
        "part", F.pmod(F.xxhash64("query_id"), parts))
    present = visiting.select(*[F.col(c).alias(c) for c in ("ring", "part")]).distinct()
    visited = index.select("ring", "vec_id", "vector").join(present, "ring")

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not len(asked) or not len(held):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        query, vec = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        order = np.argsort(vec, kind="stable")  # so that ties fall to the smaller id
        vec = vec[order]
        score = inner_products(matrix(asked["vector"].combine_chunks(), dim), matrix(held["vector"].combine_chunks(), dim)[order])
        found = []
        for i, row in enumerate(score):
            top = np.argsort(-row, kind="stable")[:k + 1]
            top = top[vec[top] != query[i]][:k]
            found.append(pd.DataFrame({"query_id": query[i], "vec_id": vec[top], "score": row[top]}))
        return pa.Table.from_pandas(pd.concat(found), preserve_index=False)

    return visiting.select("ring", "part", "query_id", "vector").groupBy("ring", "part").cogroup(
        visited.select(*[F.col(c).alias(c) for c in ("ring", "part", "vec_id", "vector")]).groupBy("ring", "part")).applyInArrow(
        best, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _padded(rows: DataFrame, name: Column, vector: Column, dim: int, alias: str) -> DataFrame:
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(dim) - F.size(vector))
    return rows.select(name.cast("long").alias(alias), F.concat(vector.cast("array<long>"), zeros).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, ties to the smaller id.

    ``vectors`` has (vec_id, vector), ``queries`` (query_id, vector), with arrays of
    integers; a shorter vector counts as filled up with zeros.  A vector with the
    query's id is not a result.  Null vectors take no part.  A query gets fewer
    than k rows if there are fewer vectors.
    """
    vectors, queries = (t.filter("vector is not null") for t in (vectors, queries))
    size = vectors.select(F.size("vector").alias("n"), F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("s")) \
        .unionByName(queries.select(F.size("vector").alias("n"), F.lit(0.0).alias("s"))).agg(F.max("n"), F.max("s")).first()
    dim, square = size[0] or 0, size[1] or 0.0
    vectors = _padded(vectors, F.col("vec_id"), F.col("vector"), dim, "vec_id")
    queries = _padded(queries, F.col("query_id"), F.col("vector"), dim, "query_id")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()["vector"]
    if not len(sample):
        return queries.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"),
                              F.lit(0).cast("long").alias("score")).filter("false")
    pivots = choose_pivots(lift(np.stack(sample), square))
    index = build_index(vectors, dim, pivots, square)
    rings = index.groupBy("ring", "pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), dim)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(pivot_distances(lift(rows, 0), pivots)), pa.list_(pa.float64())),
                 pa.array((rows.astype(float) ** 2).sum(1))], ["query_id", "vector", "distances", "square"])

    queries = materialize(queries.mapInArrow(
        measure, "query_id long, vector array<long>, distances array<double>, square double"), "vector-queries")
    apart = queries.select("query_id", "square", F.array_min("distances").alias("nearest"),
                           F.posexplode("distances").alias("pivot", "apart"))
    # the nearest a vector of the ring can be, and the largest inner product that this allows
    gap = F.greatest(F.col("low") - F.col("apart"), F.col("apart") - F.col("high"), F.lit(0.0))
    total = F.col("square") + F.lit(square)
    met = apart.join(rings, "pivot").withColumn("bound", (total - gap * gap) / 2 + total * 1e-9 + 1)

    closest = Window.partitionBy("query_id").orderBy("gap", "ring")
    first = met.filter("apart = nearest").withColumn("gap", gap).withColumn("turn", F.row_number().over(closest)) \
        .filter("turn <= 2").select("query_id", "ring")
    first = materialize(first, "first-rings")
    found = materialize(search_rings(first, queries, index, dim, k), "first-results")
    reach = _ranked(found, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("reach"))
    rest = met.join(reach, "query_id", "left").filter("reach is null or bound >= reach").select("query_id", "ring") \
        .join(first, ["query_id", "ring"], "left_anti")
    found = found.union(search_rings(materialize(rest, "other-rings"), queries, index, dim, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
