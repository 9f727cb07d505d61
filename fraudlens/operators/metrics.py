"""Classifier metrics over any ``(label, score)`` table, as aggregations.

Every metric is one grouped aggregate over the scored rows followed by work
on a smaller table: four counts for the confusion matrix, one row per distinct
score for the curves, ordered within ranges of scores, one row per threshold for
the sweep. The scored rows are never collected.

All functions take optional ``groups`` columns (for example
``["model_version"]``) and then return one result per group, so several
models are evaluated in the same passes instead of one query per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.expr import safe_div

POS = "is_fraud"
SCORE = "fraud_prob"


def _g(groups: Sequence[str]) -> list[Column]:
    return [F.col(g) for g in groups]


_ALL = "__all"


def _keyed(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table a constant group column so per-group joins always have a key."""
    if groups:
        return df, list(groups)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def confusion(df: DataFrame, threshold: float | Column = 0.5, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    """TN, FP, FN, TP per group. ``threshold`` may be a column (for a per-group threshold)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = F.col(score) >= t
    y = F.col(label) == 1
    return df.groupBy(*_g(groups)).agg(
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
    )


def precision_col(tp: Column, fp: Column) -> Column:
    return safe_div(tp, tp + fp)


def recall_col(tp: Column, fn: Column) -> Column:
    return safe_div(tp, tp + fn)


def f2_col(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_div(tp * 5, tp * 5 + fn * 4 + fp)


def prf(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        *groups,
        precision_col(tp, fp).alias("precision"), recall_col(tp, fn).alias("recall"), f2_col(tp, fp, fn).alias("f2"),
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    f1_1 = safe_div(p1 * r1 * 2, p1 + r1)
    f1_0 = safe_div(p0 * r0 * 2, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    w1, w0 = safe_div(s1, total), safe_div(s0, total)

    def row(label, p, r, f1, support):
        return F.struct(
            F.lit(label).alias("label"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
            f1.cast("double").alias("f1"), support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, safe_div(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, total),
    )
    return counts.select(F.inline(rows))


# Score ranges per unit of log odds. Models crowd their scores near 0 and 1, where log odds spread them out.
RANGES_PER_UNIT = 256
# Log odds of doubles below 1 end before 37; smaller scores than the matching odds share the lowest range.
LAST_RANGE = 40 * RANGES_PER_UNIT


def score_range(score: Column) -> Column:
    """Order-preserving range number of a score; null and negative scores are in the lowest one."""
    place = F.floor(F.log(score / (1.0 - score)) * RANGES_PER_UNIT).cast("int")
    inside = F.greatest(F.lit(-LAST_RANGE), place)
    return F.when(score >= 1.0, F.lit(LAST_RANGE)).when(score > 0.0, inside).otherwise(F.lit(-LAST_RANGE))


def score_points(df: DataFrame, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct score, with cumulative counts and the group's totals.

    ``alerts``/``tp`` count rows scored at or above the point; ``neg_below``
    counts negatives strictly below it; ``rows``/``positives`` are group totals.
    Totals per score range are summed up first, and scores are then ordered
    within their range only, so many tasks share the scores of one model.
    """
    per = df.groupBy(*_g(groups), F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
    )
    per = per.withColumn("__range", score_range(F.col("threshold")))
    part = Window.partitionBy(*_g(groups))
    higher = part.orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = per.groupBy(*_g(groups), "__range").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    ranges = totals.select(
        *[F.col(g).alias(f"__{g}") for g in groups],
        F.col("__range").alias("__at"),
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("__n"),
        F.coalesce(F.sum("pos").over(higher), F.lit(0)).alias("__pos"),
        F.sum("n").over(part).alias("rows"),
        F.sum("pos").over(part).alias("positives"),
    )
    same = F.col("__range") == F.col("__at")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    down = Window.partitionBy(*_g(groups), "__range").orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = per.join(ranges, same).select(
        *groups,
        "threshold",
        "n",
        "pos",
        (F.col("__n") + F.sum("n").over(down)).alias("alerts"),
        (F.col("__pos") + F.sum("pos").over(down)).alias("tp"),
        "rows",
        "positives",
    )
    negatives_above = F.col("alerts") - F.col("tp")
    return points.withColumn("neg_below", F.col("rows") - F.col("positives") - negatives_above)


def pr_curve(df: DataFrame, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    pts = score_points(df, label, score, groups)
    return pts.select(
        *groups,
        "threshold",
        safe_div(F.col("tp"), F.col("alerts")).alias("precision"),
        safe_div(F.col("tp"), F.col("positives")).alias("recall"),
        F.col("alerts").cast("bigint"),
        safe_div(F.col("positives"), F.col("rows"), None).alias("no_skill"),
    ).orderBy(*groups, "threshold")


def average_precision(df: DataFrame, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    """Step-wise average precision (not a trapezoidal area) and prevalence per group."""
    pts = score_points(df, label, score, groups)
    # Recall rises by pos / P at each point; precision at the point is tp / alerts.
    contrib = safe_div(F.col("pos"), F.col("positives"), None) * (F.col("tp") / F.col("alerts"))
    return pts.groupBy(*_g(groups)).agg(
        F.when(F.max("positives") > 0, F.sum(contrib)).alias("average_precision"),
        safe_div(F.max("positives"), F.max("rows"), None).alias("prevalence"),
    )


def roc_auc(df: DataFrame, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half, per group."""
    pts = score_points(df, label, score, groups)
    neg_here = F.col("n") - F.col("pos")
    pairs = (F.max("positives") * (F.max("rows") - F.max("positives"))).cast("double")
    wins = F.sum(F.col("pos") * (F.col("neg_below") + neg_here * 0.5))
    return pts.groupBy(*_g(groups)).agg(F.when(pairs > 0, wins / pairs).alias("roc_auc"))


def threshold_grid(spark: SparkSession, start_milli: int = 10, step_milli: int = 5, count: int = 178) -> DataFrame:
    """Thresholds ``(start + step * i) / 1000`` for ``i`` in ``[0, count)``."""
    return spark.range(count).select(
        F.col("id").cast("int").alias("i"), ((F.lit(start_milli) + F.col("id") * step_milli) / F.lit(1000.0)).alias("threshold")
    )


def grid_bucket(score: Column, start_milli: int = 10, step_milli: int = 5, count: int = 178) -> Column:
    """Index of the highest threshold at or below ``score``; -1 below the grid."""

    def t(i: Column) -> Column:
        return (F.lit(start_milli) + i * step_milli) / F.lit(1000.0)

    i0 = F.floor((score * 1000.0 - start_milli) / step_milli).cast("int")
    i1 = F.when(t(i0 + 1) <= score, i0 + 1).when(t(i0) > score, i0 - 1).otherwise(i0)
    return F.least(F.greatest(i1, F.lit(-1)), F.lit(count - 1))


def threshold_sweep(spark: SparkSession, df: DataFrame, label: str = POS, score: str = SCORE, groups: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F2 and alerts at every grid threshold; each score is bucketed once."""
    out_groups = list(groups)
    df, keys = _keyed(df, groups)
    per = df.groupBy(*_g(keys), grid_bucket(F.col(score)).alias("i")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
    )
    # 178 grid rows per group, generated from the group keys alone.
    grid = per.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(0), F.lit(177))).alias("i"))
    grid = grid.withColumn("threshold", (F.lit(10) + F.col("i") * 5) / F.lit(1000.0))
    part = Window.partitionBy(*_g(keys))
    down = part.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Scores below the grid (bucket -1) count only towards the group's positives.
    totals = per.groupBy(*_g(keys)).agg(F.sum("pos").alias("positives"))
    cum = (
        grid.join(per, [*keys, "i"], "left")
        .select(*keys, "i", "threshold", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("pos", F.lit(0)).alias("pos"))
        .select(*keys, "i", "threshold", F.sum("n").over(down).alias("alerts"), F.sum("pos").over(down).alias("tp"))
        .join(totals, keys, "inner")
    )
    tp, alerts = F.col("tp"), F.col("alerts")
    fp, fn = alerts - tp, F.col("positives") - tp
    return cum.select(
        *out_groups,
        "threshold",
        precision_col(tp, fp).alias("precision"),
        recall_col(tp, fn).alias("recall"),
        f2_col(tp, fp, fn).alias("f2"),
        alerts.cast("bigint").alias("alerts"),
    ).orderBy(*out_groups, "threshold")


def best_threshold(sweep: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Per group, the lowest threshold with the highest F2."""
    if not groups:
        return sweep.orderBy(F.desc("f2"), F.asc("threshold")).limit(1)
    w = Window.partitionBy(*_g(groups)).orderBy(F.desc("f2"), F.asc("threshold"))
    return sweep.withColumn("__r", F.row_number().over(w)).filter("__r = 1").drop("__r")


def business_cost(
    df: DataFrame,
    threshold: float | Column = 0.5,
    false_alert_cost: float = 25.0,
    amount: str = "amount_cad",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Cost of missed frauds (``fn * A``) and false alerts, saving (``tp * A``) and net benefit.

    ``A`` is the mean amount of the fraud rows. ``threshold`` may be a column.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(SCORE) >= t
    y = F.col(POS) == 1
    agg = df.groupBy(*_g(groups)).agg(
        F.max(t).cast("double").alias("threshold"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"),
        F.count_if(pred & y).alias("tp"),
        F.avg(F.when(y, F.col(amount))).alias("A"),
    )
    a = F.coalesce(F.col("A"), F.lit(0.0))
    missed = F.col("fn") * a
    false_alerts = F.col("fp") * F.lit(false_alert_cost)
    saving = F.col("tp") * a
    return agg.select(
        *groups,
        "threshold",
        F.col("A").alias("mean_fraud_amount"),
        missed.alias("missed_cost"),
        false_alerts.alias("false_alert_cost"),
        (missed + false_alerts).alias("total_cost"),
        saving.alias("saving"),
        (saving - missed - false_alerts).alias("net_benefit"),
    )


def probability_histogram(df: DataFrame, bins: int = 60, label: str = POS, score: str = SCORE) -> DataFrame:
    """Equal-width density histogram per label over that label's own range; all bins kept."""
    rng = df.groupBy(F.col(label).alias("label")).agg(
        F.min(score).alias("lo0"), F.max(score).alias("hi0"), F.count(F.lit(1)).alias("label_rows")
    )
    rng = rng.select(
        "label", "label_rows",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row per label: bounded, so it rides along every scored row.
    binned = df.select(F.col(label).alias("label"), F.col(score).alias("p")).join(F.broadcast(rng), "label")
    b = F.least(F.floor((F.col("p") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins))
    counts = binned.groupBy("label", b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = rng.select("label", "label_rows", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["label", "bin"], "left")
        .select(
            F.col("label").cast("int"), F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            (F.coalesce("rows", F.lit(0)) / (F.col("label_rows") * F.col("w"))).alias("density"),
        )
        .orderBy("label", "bin")
    )


def threshold_backtest(df: DataFrame, time: str, false_alert_cost: float = 25.0) -> DataFrame:
    """Per month but the first: the threshold tuned on all earlier months against 0.50.

    The scored rows are read once, into counts per month and grid step. All
    else is running totals over that small table, so later months never change
    an earlier one's row. ``df`` has ``is_fraud, fraud_prob, amount_cad`` and ``time``.
    """
    steps, default = 178, 98  # step 98 of the grid is 0.50
    month = F.year(time) * 12 + F.month(time) - 1
    y = F.col(POS) == 1
    per = df.groupBy(month.alias("month"), grid_bucket(F.col(SCORE)).alias("i")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos"), F.sum(F.when(y, F.col("amount_cad"))).alias("loss")
    )
    totals = per.groupBy("month").agg(F.sum("n").alias("rows"), F.sum("pos").alias("frauds"), F.sum("loss").alias("loss"))
    grid = totals.select("month", F.explode(F.sequence(F.lit(-1), F.lit(steps - 1))).alias("i"))
    full = grid.join(per.drop("loss"), ["month", "i"], "left").fillna(0, ["n", "pos"])
    down = Window.partitionBy("month").orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = full.select("month", "i", F.sum("n").over(down).alias("alerts"), F.sum("pos").over(down).alias("tp"))
    before = Window.partitionBy("i").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("*", F.sum("alerts").over(before).alias("old_alerts"), F.sum("tp").over(before).alias("old_tp"))
    # Every row counts at step -1, so that step holds the totals.
    old_frauds = F.max(F.when(F.col("i") == -1, F.col("old_tp"))).over(Window.partitionBy("month"))
    old_f2 = f2_col(F.col("old_tp"), F.col("old_alerts") - F.col("old_tp"), old_frauds - F.col("old_tp"))
    at = F.struct((-F.col("i")).alias("less"), "alerts", "tp")
    chosen = (
        counts.withColumn("old_f2", old_f2)
        .where("i >= 0 AND old_alerts IS NOT NULL")
        .groupBy("month")
        .agg(F.max(F.struct("old_f2", at.alias("at")))["at"].alias("tuned"), F.max(F.when(F.col("i") == default, at)).alias("default"))
        .join(totals, "month")
    )
    mean = F.coalesce(F.try_divide("loss", "frauds"), F.lit(0.0))
    out = []
    for name in ("default", "tuned"):
        tp, fp = F.col(f"{name}.tp"), F.col(f"{name}.alerts") - F.col(f"{name}.tp")
        fn = F.col("frauds") - tp
        out.append((f2_col(tp, fp, fn).alias(f"f2_{name}"), (tp * mean - fn * mean - fp * F.lit(false_alert_cost)).alias(f"net_benefit_{name}")))
    return chosen.select(
        F.floor(F.col("month") / 12).cast("int").alias("year"),
        (F.col("month") % 12 + 1).cast("int").alias("month_num"),
        F.col("rows").alias("transactions"),
        "frauds",
        ((F.lit(10) - F.col("tuned.less") * 5) / F.lit(1000.0)).alias("tuned_threshold"),
        *[f2 for f2, _ in out],
        *[net for _, net in out],
    ).orderBy("year", "month_num")
