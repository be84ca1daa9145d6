"""Distributed numbering, quantiles and the stratified split against brute force."""

import math
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from procurisk.functions.ranking import (exact_median, exact_quantile, ntile, prefix_sums, rank,
                                         row_index)


def sample_frame(spark, n=500, seed=3):
    rnd = random.Random(seed)
    rows = [(i, rnd.choice(["a", "b", None]), rnd.randint(0, 40) if rnd.random() > 0.05 else None)
            for i in range(n)]
    return spark.createDataFrame(rows, "id long, g string, v int").repartition(7)


def test_row_index_and_ntile_match_windows(spark):
    df = sample_frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    w = Window.partitionBy("g").orderBy(*order)
    want = {r.id: (r.rn, r.nt) for r in df.select(
        "id", F.row_number().over(w).alias("rn"), F.ntile(4).over(w).alias("nt")).collect()}
    got_idx = {r.id: r.row_idx for r in row_index(df, order, ["g"]).collect()}
    got_nt = {r.id: r.ntile for r in ntile(df, 4, order, ["g"]).collect()}
    assert got_idx == {k: v[0] for k, v in want.items()}
    assert got_nt == {k: v[1] for k, v in want.items()}


def test_rank_matches_window(spark):
    df = sample_frame(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())
    want = {r.id: r.rk for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    got = {r.id: r.rank for r in rank(df, [F.col("v").desc_nulls_first()], ["v"], ["g"],
                                      tie_break=[F.col("id").asc()]).collect()}
    assert got == want


def test_exact_quantiles(spark):
    df = sample_frame(spark)
    vals = sorted(r.v for r in df.collect() if r.v is not None)
    assert exact_median(df, "v").first()[0] == statistics.median(vals)
    pos = (len(vals) - 1) * 0.9
    lo = math.floor(pos)
    want = vals[lo] + (vals[min(lo + 1, len(vals) - 1)] - vals[lo]) * (pos - lo)
    assert abs(float(exact_quantile(df, "v", 0.9).first()[0]) - want) < 1e-9


def test_prefix_sums(spark):
    df = sample_frame(spark).filter(F.col("v").isNotNull())
    got = {r.id: r.v_cum for r in prefix_sums(df, [F.col("v").asc(), F.col("id").asc()],
                                              ["v"]).collect()}
    total, want = 0, {}
    for r in sorted(df.collect(), key=lambda r: (r.v, r.id)):
        total += r.v
        want[r.id] = total
    assert got == want
