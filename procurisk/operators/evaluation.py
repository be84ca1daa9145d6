"""Evaluation of late-delivery scores: curves, areas, confusion counts and the cost sweep.

Scores are first reduced to one row per distinct score value with its late
and on-time counts; curves and areas come from running sums over those rows
(``prefix_sums``), so no step sorts all orders in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurisk.functions.columns import half_even
from procurisk.functions.ranking import prefix_sums
from procurisk.session import cut_lineage

COST_FN = 12000.0   # cost of a late delivery that was not flagged (missed)
COST_FP = 600.0     # cost of intervening on an order that would have been on time


def _d(c: str) -> F.Column:
    return F.col(c).cast("double")


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    """num / den, or 0 when the ratio is undefined."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def threshold_grid(n: int = 91, start: float = 0.05, stop: float = 0.95) -> list[float]:
    """Evenly spaced thresholds: ``i * ((stop - start) / (n - 1)) + start``, last set to ``stop``."""
    step = 0.9 / 90 if (n, start, stop) == (91, 0.05, 0.95) else (stop - start) / (n - 1)
    grid = [i * step + start for i in range(n)]
    grid[-1] = stop
    return grid


def _thresholds_cleared(p: F.Column, grid: list[float]) -> F.Column:
    """Number of grid thresholds ``t`` with ``t <= p`` (the grid is increasing, evenly spaced).

    An arithmetic guess from the spacing is corrected by one step in either
    direction against the exact grid values, so the count is exact without
    comparing every row with every threshold.
    """
    n = len(grid)
    start, step = grid[0], (grid[-1] - grid[0]) / (n - 1)
    arr = F.array(*[F.lit(float(t)) for t in grid])
    guess = F.least(F.greatest(F.floor((p - F.lit(start)) / F.lit(step)) + 1, F.lit(0)),
                    F.lit(n)).cast("int")
    # element_at is 1-based: threshold number k (0-based) is element k + 1.
    below = F.when((guess > 0) & (F.element_at(arr, F.greatest(guess, F.lit(1))) > p), guess - 1)
    above = F.when((guess < n) & (F.element_at(arr, F.least(guess + 1, F.lit(n))) <= p), guess + 1)
    return F.when(p.isNull(), F.lit(0)).otherwise(F.coalesce(below, above, guess))


def score_counts(scored: DataFrame, score: str, label: str = "is_late") -> DataFrame:
    """One row per distinct non-NULL score: late (pos) and on-time (neg) rows.

    The result (at most one row per distinct score) is checkpointed, so the
    running sums and totals built on it do not re-read the orders.
    """
    counts = (scored.filter(F.col(score).isNotNull())
              .groupBy(F.col(score).cast("double").alias("s"))
              .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
                   F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg")))
    return cut_lineage(counts)


def _descending_counts(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Distinct scores with counts at or above each score, plus class totals."""
    counts = score_counts(scored, score, label)
    cum = prefix_sums(counts, [F.col("s").desc()], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(scored: DataFrame, score: str = "late_probability",
              label: str = "is_late") -> DataFrame:
    """False and true positive rate at every distinct score, from (0, 0); all points kept."""
    cum = _descending_counts(scored, score, label)
    pts = cum.select(F.col("s").alias("threshold"),
                     F.try_divide(F.col("neg_cum").cast("double"), F.col("N").cast("double")).alias("fpr"),
                     F.try_divide(F.col("pos_cum").cast("double"), F.col("P").cast("double")).alias("tpr"))
    origin = scored.sparkSession.createDataFrame([(None, 0.0, 0.0)],
                                                 "threshold double, fpr double, tpr double")
    return origin.unionByName(pts)


def precision_recall_curve(scored: DataFrame, score: str = "late_probability",
                           label: str = "is_late") -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end."""
    cum = _descending_counts(scored, score, label)
    pts = cum.select(
        F.col("s").alias("threshold"),
        (F.col("pos_cum").cast("double") / (F.col("pos_cum") + F.col("neg_cum")).cast("double"))
        .alias("precision"),
        F.coalesce(F.try_divide(F.col("pos_cum").cast("double"), F.col("P").cast("double")),
                   F.lit(0.0)).alias("recall"))
    end = scored.sparkSession.createDataFrame([(None, 1.0, 0.0)],
                                              "threshold double, precision double, recall double")
    return pts.unionByName(end)


def average_precision(scored: DataFrame, score: str = "late_probability",
                      label: str = "is_late") -> DataFrame:
    """Step-wise average precision: sum of recall increments times precision (not interpolated)."""
    cum = _descending_counts(scored, score, label)
    term = F.try_divide(F.col("pos").cast("double"), F.col("P").cast("double")) * (
        F.col("pos_cum").cast("double") / (F.col("pos_cum") + F.col("neg_cum")).cast("double"))
    return cum.agg(half_even(F.sum(term), 4).alias("average_precision"))


def auc(scored: DataFrame, score: str, label: str = "is_late") -> DataFrame:
    """Probability a random late row outscores a random on-time row (ties count half)."""
    counts = score_counts(scored, score, label)
    cum = prefix_sums(counts, [F.col("s").asc()], ["neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    wins = (F.col("neg_cum") - F.col("neg")).cast("double") + 0.5 * F.col("neg").cast("double")
    area = cum.agg(F.sum(F.col("pos").cast("double") * wins).alias("_w")).crossJoin(totals)
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("_w") / (F.col("P").cast("double") * F.col("N").cast("double")))
                       .alias("auc"))


def roc_auc(scored: DataFrame, late_score: str = "late_probability",
            anomaly_score: str = "anomaly_score", label: str = "is_late") -> DataFrame:
    """One row: areas under the ROC curve of the late probability and of the anomaly score."""
    scored = scored.select(late_score, anomaly_score, label).persist()
    a = auc(scored, late_score, label).select(half_even("auc", 4).alias("auc_late"))
    b = auc(scored, anomaly_score, label).select(half_even("auc", 4).alias("auc_anomaly"))
    return a.crossJoin(b)


def confusion_counts(scored: DataFrame, score: str = "late_probability", cut: float = 0.5,
                     label: str = "is_late") -> DataFrame:
    pred = F.coalesce(F.col(score) >= cut, F.lit(False))
    late = F.col(label) == 1
    return scored.agg(
        F.count(F.when(~late & ~pred, 1)).alias("tn"), F.count(F.when(~late & pred, 1)).alias("fp"),
        F.count(F.when(late & ~pred, 1)).alias("fn"), F.count(F.when(late & pred, 1)).alias("tp"))


def classification_report(scored: DataFrame, score: str = "late_probability", cut: float = 0.5,
                          label: str = "is_late") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = confusion_counts(scored, score, cut, label)
    d, z = _d, _ratio
    per = c.select(
        z(d("tn"), d("tn") + d("fn")).alias("p0"), z(d("tn"), d("tn") + d("fp")).alias("r0"),
        z(2 * d("tn"), 2 * d("tn") + d("fp") + d("fn")).alias("f0"), (d("tn") + d("fp")).alias("s0"),
        z(d("tp"), d("tp") + d("fp")).alias("p1"), z(d("tp"), d("tp") + d("fn")).alias("r1"),
        z(2 * d("tp"), 2 * d("tp") + d("fp") + d("fn")).alias("f1"), (d("tp") + d("fn")).alias("s1"),
        z(d("tp") + d("tn"), d("tp") + d("tn") + d("fp") + d("fn")).alias("acc"))
    n = F.col("s0") + F.col("s1")

    def wmean(a, b):
        return z(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), n)
    def row(name, p, r, f, sup):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        sup.alias("support"))
    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", none, none, F.col("acc"), n),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", wmean("p0", "p1"), wmean("r0", "r1"), wmean("f0", "f1"), n))
    out = per.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("label", half_even("precision", 4).alias("precision"),
                      half_even("recall", 4).alias("recall"), half_even("f1", 4).alias("f1"),
                      F.col("support").cast("bigint").alias("support"))


def threshold_sweep(scored: DataFrame, score: str = "late_probability", label: str = "is_late",
                    cost_fn: float = COST_FN, cost_fp: float = COST_FP,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts, precision, recall, F1 and expected cost at each threshold.

    One pass over the orders: each row is placed in the bucket of thresholds
    it clears (comparisons against the unrounded grid), bucket counts are
    aggregated, and every threshold's counts are sums over the few buckets.
    """
    grid = thresholds or threshold_grid()
    spark = scored.sparkSession
    bucket = _thresholds_cleared(F.col(score), grid)
    counts = (scored.select(F.coalesce(bucket, F.lit(0)).alias("b"),
                            (F.col(label) == 1).alias("late"))
              .groupBy("b").agg(F.count(F.when(F.col("late"), 1)).alias("late_n"),
                                F.count(F.when(~F.col("late"), 1)).alias("ontime_n")))
    g = spark.createDataFrame([(i, float(t)) for i, t in enumerate(grid)], "i int, t double")
    # Row clears threshold i when its bucket (number of thresholds <= score) exceeds i.
    joined = F.broadcast(g).crossJoin(F.broadcast(counts))
    sweep = joined.groupBy("i", "t").agg(
        F.sum(F.when(F.col("b") > F.col("i"), F.col("late_n")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("b") > F.col("i"), F.col("ontime_n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("b") <= F.col("i"), F.col("late_n")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("b") <= F.col("i"), F.col("ontime_n")).otherwise(0)).alias("tn"))
    full = g.join(sweep.drop("t"), "i", "left").na.fill(0, ["tp", "fp", "fn", "tn"])
    d, z = _d, _ratio
    return full.select(
        F.col("i"),
        half_even("t", 3).alias("threshold"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        (F.col("tp") + F.col("fp")).cast("bigint").alias("interventions"),
        half_even(z(d("tp"), d("tp") + d("fp")), 4).alias("precision"),
        half_even(z(d("tp"), d("tp") + d("fn")), 4).alias("recall"),
        half_even(z(2 * d("tp"), 2 * d("tp") + d("fp") + d("fn")), 4).alias("f1"),
        (d("fn") * cost_fn + d("fp") * cost_fp).alias("expected_cost"),
    ).orderBy("i").drop("i")


def optimal_thresholds(sweep: DataFrame) -> DataFrame:
    """Sweep rows of least expected cost and of greatest F1, ties to the lowest threshold."""
    cols = [c for c in sweep.columns]
    best_cost = sweep.orderBy(F.col("expected_cost").asc(), F.col("threshold").asc()).limit(1)
    best_f1 = sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)
    return (best_cost.select(F.lit("min_cost").alias("criterion"), *cols)
            .unionByName(best_f1.select(F.lit("max_f1").alias("criterion"), *cols)))


def flagged_sweep(sweep: DataFrame, cost_fn: float = COST_FN) -> DataFrame:
    """The sweep with the cost and saving against doing nothing, and marks at the cheapest threshold and at that of greatest F1."""
    baseline = (F.col("tp") + F.col("fn")).cast("double") * cost_fn
    saving = (F.lit(1.0) - F.col("expected_cost") / F.greatest(baseline, F.lit(1.0))) * 100.0
    best = optimal_thresholds(sweep).groupBy().pivot("criterion", ["min_cost", "max_f1"]).agg(F.first("threshold"))
    return sweep.crossJoin(F.broadcast(best)).select(
        *sweep.columns, baseline.alias("baseline_cost"), half_even(saving, 1).alias("saving_pct"),
        (F.col("threshold") == F.col("min_cost")).alias("recommended"), (F.col("threshold") == F.col("max_f1")).alias("max_f1"))


def alert_recommendation(sweep: DataFrame, n_late: DataFrame, cost_fn: float = COST_FN) -> DataFrame:
    """One row: the cost-optimal threshold, its counts, the best-F1 threshold and the saving.

    ``n_late`` is a one-row frame with column ``n_late`` (late orders); doing
    nothing costs ``n_late * cost_fn``.
    """
    opt = optimal_thresholds(sweep)
    best = opt.filter(F.col("criterion") == "min_cost").drop("criterion")
    f1 = opt.filter(F.col("criterion") == "max_f1").select(
        F.col("threshold").alias("max_f1_threshold"))
    row = best.crossJoin(f1).crossJoin(n_late)
    baseline = F.col("n_late").cast("double") * cost_fn
    saving = (F.lit(1.0) - F.col("expected_cost") / F.greatest(baseline, F.lit(1.0))) * 100.0
    return row.select(F.col("threshold").alias("recommended_threshold"), "tp", "fp", "fn",
                      "interventions", "recall", "precision", "f1", "expected_cost",
                      "max_f1_threshold", baseline.alias("baseline_cost"),
                      half_even(saving, 1).alias("saving_pct"))
