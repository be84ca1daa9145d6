"""Ordered numbering that scales past one task.

A window without ``PARTITION BY`` (or partitioned by a key that holds a large
share of the rows, such as a plant or a class label) sorts every row in one
task.  ``row_index`` numbers rows 1..n in a given order with the work spread
over many tasks:

1. range-partition on (group, order) and sort each partition,
2. tag every row with its partition and a per-partition increasing id,
3. count rows per (group, partition) -- a table of groups x partitions rows --
   and turn the counts into running offsets,
4. join the offsets back: index = offset + position within the partition.

The tagged rows are checkpointed to the shared checkpoint folder, so the ids
stay fixed even if an executor is lost and a stage is recomputed.  ``ntile``,
``rank`` and ``percent_rank`` are derived from the index with plain
aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurisk.session import cut_lineage


def row_index(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
              name: str = "row_idx") -> DataFrame:
    """Add ``name`` = 1..n within each ``partition_by`` group in ``order``.

    Rows that tie on every order expression may receive their numbers in any
    order; include a unique column in ``order`` when that matters.
    """
    part = list(partition_by)
    sort_keys = [F.col(c).asc_nulls_last() for c in part] + list(order)
    # The input is read twice (range-bound sampling, then the checkpoint); keep it once.
    src = df.persist()
    tagged = (src.repartitionByRange(*sort_keys)
                 .sortWithinPartitions(*sort_keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    src.unpersist()
    stats = (tagged.groupBy(*part, "_pid")
                   .agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*part).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = stats.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in part],
                             F.col("_pid").alias("_o_pid"), "_first", "_offset")
    cond = tagged["_pid"] == offsets["_o_pid"]
    for c in part:
        cond = cond & tagged[c].eqNullSafe(offsets[f"_o_{c}"])
    out = tagged.join(offsets, cond, "inner")
    out = out.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_first", "_offset", "_o_pid", *[f"_o_{c}" for c in part])


def group_sizes(df: DataFrame, partition_by: Sequence[str], name: str = "_group_n") -> DataFrame:
    """Join each row's group size (NULL keys form one group)."""
    part = list(partition_by)
    if not part:
        total = df.agg(F.count(F.lit(1)).alias(name))
        return df.crossJoin(F.broadcast(total))
    sizes = df.groupBy(*part).agg(F.count(F.lit(1)).alias(name))
    sizes = sizes.select(*[F.col(c).alias(f"_s_{c}") for c in part], name)
    out = df.join(sizes, _null_safe_on_named(df, sizes, part), "inner")
    return out.drop(*[f"_s_{c}" for c in part])


def _null_safe_on_named(df: DataFrame, sizes: DataFrame, part: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in part:
        cond = cond & df[c].eqNullSafe(sizes[f"_s_{c}"])
    return cond


def ntile_from_index(idx: Column, n_rows: Column, tiles: int) -> Column:
    """NTILE bucket of a 1-based index: sizes differ by at most one, larger first."""
    q = F.floor(n_rows / F.lit(tiles))
    r = n_rows - q * F.lit(tiles)
    big = q + 1
    in_big = idx <= r * big
    bucket = F.when(in_big, F.floor((idx - 1) / big) + 1).otherwise(
        r + F.floor((idx - 1 - r * big) / F.greatest(q, F.lit(1))) + 1)
    return bucket.cast("int")


def ntile(df: DataFrame, tiles: int, order: Sequence[Column], partition_by: Sequence[str] = (),
          name: str = "ntile") -> DataFrame:
    indexed = group_sizes(row_index(df, order, partition_by, "_idx"), partition_by)
    out = indexed.withColumn(name, ntile_from_index(F.col("_idx"), F.col("_group_n"), tiles))
    return out.drop("_idx", "_group_n")


def rank(df: DataFrame, order: Sequence[Column], value_cols: Sequence[str],
         partition_by: Sequence[str] = (), name: str = "rank",
         tie_break: Sequence[Column] = ()) -> DataFrame:
    """SQL ``RANK``: rows equal in ``value_cols`` share the lowest index.

    ``order`` sorts by ``value_cols``; ``tie_break`` only makes the index
    deterministic and does not affect the rank.
    """
    indexed = row_index(df, list(order) + list(tie_break), partition_by, "_idx")
    keys = list(partition_by) + list(value_cols)
    firsts = indexed.groupBy(*keys).agg(F.min("_idx").alias(name))
    firsts = firsts.select(*[F.col(c).alias(f"_r_{c}") for c in keys], name)
    cond = F.lit(True)
    for c in keys:
        cond = cond & indexed[c].eqNullSafe(firsts[f"_r_{c}"])
    out = indexed.join(firsts, cond, "inner").drop("_idx", *[f"_r_{c}" for c in keys])
    return out.withColumn(name, F.col(name).cast("int"))


def _value_at_ranks(df: DataFrame, column: str, ranks: dict[str, Column]) -> DataFrame:
    """One row with the value at each 1-based rank of the sorted non-NULL values.

    Values are first counted per distinct value (combined map-side, so a value
    repeated on a large share of the rows collapses to one row), then running
    counts over the distinct values locate each rank.  ``ranks`` maps output
    names to expressions of ``_n``, the number of non-NULL values.
    """
    counts = (df.select(F.col(column).alias("_v")).filter(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_c")))
    cum = prefix_sums(counts, [F.col("_v").asc()], ["_c"])
    n = cum.agg(F.sum("_c").alias("_n"))
    located = cum.crossJoin(F.broadcast(n))
    lo = F.col("_c_cum") - F.col("_c")
    picks = [F.max(F.when((lo < r) & (r <= F.col("_c_cum")), F.col("_v"))).alias(name)
             for name, r in ranks.items()]
    return located.agg(*picks, F.max("_n").alias("_n"))


def exact_quantile(df: DataFrame, column: str, q: float, name: str | None = None) -> DataFrame:
    """One-row frame with the exact ``q`` quantile of non-NULL ``column``.

    Linear interpolation between the closest ranks (position ``(n - 1) * q``),
    as SQL ``percentile_cont``.  The result keeps the column's type when it is
    decimal.
    """
    name = name or column
    pos = (F.col("_n") - 1) * F.lit(q)
    lo_rank = F.floor(pos) + 1
    picked = _value_at_ranks(df, column, {"_lo": lo_rank, "_hi": lo_rank + 1})
    frac = (F.col("_n") - 1) * F.lit(q) - F.floor((F.col("_n") - 1) * F.lit(q))
    value = F.when(F.col("_hi").isNull() | (frac == 0), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("_hi") - F.col("_lo")) * frac)
    return picked.select(value.alias(name))


def exact_median(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the exact median of non-NULL ``column`` (mean of the middle two)."""
    picked = _value_at_ranks(df, column, {"_a": F.floor((F.col("_n") + 1) / 2),
                                          "_b": F.ceil((F.col("_n") + 1) / 2)})
    return picked.select(((F.col("_a") + F.col("_b")) / 2).alias(column))


def prefix_sums(df: DataFrame, order: Sequence[Column], sum_cols: Sequence[str],
                suffix: str = "_cum") -> DataFrame:
    """Running (inclusive) sums of ``sum_cols`` in ``order`` over the whole frame.

    Rows are range-partitioned and sorted; each partition's totals (one row per
    partition) become offsets, and the running sum inside a partition is a
    window over that partition only.
    """
    sort_keys = list(order)
    src = df.persist()
    tagged = (src.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
              .withColumn("_pid", F.spark_partition_id()))
    tagged = cut_lineage(tagged)
    src.unpersist()
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_all = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(w_all), F.lit(0))
                                      .alias(f"_off_{c}") for c in sum_cols])
    w = Window.partitionBy("_pid").orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in sum_cols])
    out = local.join(F.broadcast(offsets), "_pid", "inner")
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_off_{c}") + F.col(f"_loc_{c}"))
    return out.drop("_pid", *[f"_off_{c}" for c in sum_cols], *[f"_loc_{c}" for c in sum_cols])
