"""Evaluation of published model scores: confusion counts, curves, thresholds and money.

Every query scores one model version (default ``gbt_2020_06``) on its scored
set: the rows of the version's last run, repeats once, null probabilities
dropped, joined to the kept transactions for the label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.functions.expr import np_round
from fraudlens.operators import metrics as M
from fraudlens.operators.scores import kept_labels, last_run_rows, scored_set
from fraudlens.session import checkpoint_root, configure
from fraudlens.sources import tables


def scored(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    configure(spark)
    labels = kept_labels(tables.card_txns(spark, data_dir))
    return scored_set(tables.model_scores(spark, data_dir), labels, version)


def confusion_matrix(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, threshold: float = 0.5) -> DataFrame:
    """TN, FP, FN, TP of a version's scores at a threshold."""
    return M.confusion(scored(spark, data_dir, version), threshold)


def precision_recall_fbeta(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F2 of a version at a threshold."""
    return M.prf(M.confusion(scored(spark, data_dir, version), threshold))


def classification_report(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return M.classification_report(M.confusion(scored(spark, data_dir, version), threshold))


def pr_curve(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Precision and recall at every distinct score, with the no-skill level."""
    return M.pr_curve(scored(spark, data_dir, version))


def average_precision(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Average precision (reported as PR-AUC) and prevalence."""
    return M.average_precision(scored(spark, data_dir, version))


def roc_auc(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Area under the ROC curve, tied scores counting half."""
    return M.roc_auc(scored(spark, data_dir, version))


def threshold_sweep(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Precision, recall, F2 and alerts at 178 thresholds from 0.010 to 0.895."""
    return M.threshold_sweep(spark, scored(spark, data_dir, version))


def best_threshold(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """The lowest threshold with the highest F2."""
    return M.best_threshold(threshold_sweep(spark, data_dir, version))


def business_cost(
    spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, threshold: float = 0.5, false_alert_cost: float = 25.0
) -> DataFrame:
    """Missed-fraud and false-alert cost, saving and net benefit at a threshold."""
    return M.business_cost(scored(spark, data_dir, version), threshold, false_alert_cost)


def threshold_comparison_of(df: DataFrame, false_alert_cost: float = 25.0) -> DataFrame:
    """Two rows, default (0.50) and tuned (F2-best), from one pass over the scored rows."""
    tuned_t = M.best_threshold(M.threshold_sweep(df.sparkSession, df)).select("threshold").scalar()
    y = F.col("is_fraud") == 1
    p = F.col("fraud_prob")
    aggs = [F.avg(F.when(y, F.col("amount_cad"))).alias("A")]
    for name, t in (("d", F.lit(0.5)), ("t", tuned_t)):
        aggs += [
            F.count_if((p >= t) & y).alias(f"{name}_tp"),
            F.count_if((p >= t) & ~y).alias(f"{name}_fp"),
            F.count_if((p < t) & y).alias(f"{name}_fn"),
        ]
    c = df.agg(*aggs, tuned_t.alias("t_threshold"))
    a = F.coalesce(F.col("A"), F.lit(0.0))

    def setting(name: str, label: str, threshold: F.Column, deltas: bool) -> F.Column:
        tp, fp, fn = F.col(f"{name}_tp"), F.col(f"{name}_fp"), F.col(f"{name}_fn")
        net = tp * a - fn * a - fp * F.lit(false_alert_cost)
        d_net = F.col("d_tp") * a - F.col("d_fn") * a - F.col("d_fp") * F.lit(false_alert_cost)
        none_l, none_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
        return F.struct(
            F.lit(label).alias("setting"), threshold.cast("double").alias("threshold"),
            M.precision_col(tp, fp).alias("precision"), M.recall_col(tp, fn).alias("recall"), M.f2_col(tp, fp, fn).alias("f2"),
            tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"), fn.cast("bigint").alias("fn"),
            net.cast("double").alias("net_benefit"),
            (tp - F.col("d_tp")).cast("bigint").alias("delta_tp") if deltas else none_l.alias("delta_tp"),
            (fp - F.col("d_fp")).cast("bigint").alias("delta_fp") if deltas else none_l.alias("delta_fp"),
            (fn - F.col("d_fn")).cast("bigint").alias("delta_fn") if deltas else none_l.alias("delta_fn"),
            (net - d_net).cast("double").alias("delta_net_benefit") if deltas else none_d.alias("delta_net_benefit"),
        )

    rows = F.array(setting("d", "default", F.lit(0.5), False), setting("t", "tuned", F.col("t_threshold"), True))
    return c.select(F.inline(rows))


def threshold_comparison(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, false_alert_cost: float = 25.0) -> DataFrame:
    """Default 0.50 against the F2-best threshold: metrics, errors and net benefit."""
    return threshold_comparison_of(scored(spark, data_dir, version), false_alert_cost)


def threshold_backtest(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION) -> DataFrame:
    """Month by month, the threshold tuned on earlier months only, compared with 0.50 on the new month."""
    configure(spark)
    labels = kept_labels(tables.card_txns(spark, data_dir)).select("trans_num", "is_fraud", "amount_cad", "trans_date_trans_time")
    scores = last_run_rows(tables.model_scores(spark, data_dir), version).select("trans_num", "fraud_prob")
    return M.threshold_backtest(scores.join(labels, "trans_num"), "trans_date_trans_time")


def probability_histogram(spark: SparkSession, data_dir: str, version: str = L.DEFAULT_MODEL_VERSION, bins: int = 60) -> DataFrame:
    """Density histogram of probabilities per label, 60 bins over each label's own range."""
    return M.probability_histogram(scored(spark, data_dir, version), bins)


def common_scored(spark: SparkSession, data_dir: str, versions: list[str] = L.MODEL_VERSIONS) -> DataFrame:
    """Long form ``model_version, trans_num, is_fraud, fraud_prob, amount_cad`` restricted to
    transactions scored by every version, written to the checkpoint folder.

    Several metrics read this set; the reliable checkpoint cuts the lineage so
    each reads finished files instead of re-planning the joins.
    """
    configure(spark)
    labels = kept_labels(tables.card_txns(spark, data_dir))
    scores = tables.model_scores(spark, data_dir)
    parts = [scored_set(scores, labels, v).select(F.lit(v).alias("model_version"), "trans_num", "is_fraud", "fraud_prob", "amount_cad") for v in versions]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    common = long.groupBy("trans_num").agg(F.count_distinct("model_version").alias("k")).filter(F.col("k") == len(versions))
    checkpoint_root(spark)
    return long.join(common.select("trans_num"), "trans_num", "left_semi").checkpoint()


GROUP = ["model_version"]


def version_order(versions: list[str]) -> F.Column:
    return F.array_position(F.array(*[F.lit(v) for v in versions]), F.col("model_version")) - 1


def model_comparison_of(long: DataFrame, versions: list[str] = L.MODEL_VERSIONS) -> DataFrame:
    """Per version: PR-AUC, ROC-AUC, F2, precision and recall (4 dp), the winner and its gain."""
    counts = M.confusion(long, 0.5, groups=GROUP)
    ap = M.average_precision(long, groups=GROUP).select("model_version", "average_precision")
    auc = M.roc_auc(long, groups=GROUP)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per = counts.join(ap, GROUP).join(auc, GROUP).select(
        "model_version",
        version_order(versions).alias("order"),
        np_round("average_precision", 4).alias("pr_auc"),
        np_round("roc_auc", 4).alias("roc_auc"),
        np_round(M.f2_col(tp, fp, fn), 4).alias("f2_score"),
        np_round(M.precision_col(tp, fp), 4).alias("precision"),
        np_round(M.recall_col(tp, fn), 4).alias("recall"),
    )
    # One row per version: the windows below rank versions, not transactions.
    w = Window.partitionBy()
    ranked = per.withColumn("best", F.max("pr_auc").over(w)).withColumn(
        "baseline", F.max(F.when(F.col("order") == 0, F.col("pr_auc"))).over(w)
    )
    ranked = ranked.withColumn("first_best", F.min(F.when(F.col("pr_auc") == F.col("best"), F.col("order"))).over(w))
    return ranked.select(
        "model_version", "pr_auc", "roc_auc", "f2_score", "precision", "recall",
        F.when(F.col("order") == F.col("first_best"), 1).otherwise(0).alias("is_winner"),
        np_round(F.col("pr_auc") - F.col("baseline"), 4).alias("pr_auc_gain"),
        "order",
    ).orderBy("order").drop("order")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions compared on their common transactions by PR-AUC, ROC-AUC, F2, precision, recall."""
    return model_comparison_of(common_scored(spark, data_dir))


def champion_of(long: DataFrame, false_alert_cost: float = 25.0, versions: list[str] = L.MODEL_VERSIONS) -> DataFrame:
    comp = model_comparison_of(long, versions)
    winner = comp.filter(F.col("is_winner") == 1).select("model_version", "pr_auc")
    rows = long.join(F.broadcast(winner.select("model_version")), GROUP, "left_semi")
    best = M.best_threshold(M.threshold_sweep(long.sparkSession, rows, groups=GROUP), GROUP).select(
        "model_version", F.col("threshold").alias("best_t")
    )
    with_t = rows.join(F.broadcast(best), GROUP, "inner")
    nb_default = M.business_cost(with_t, 0.5, false_alert_cost, groups=GROUP).select("model_version", F.col("net_benefit").alias("nb_d"))
    nb_tuned = M.business_cost(with_t, F.col("best_t"), false_alert_cost, groups=GROUP).select("model_version", F.col("net_benefit").alias("nb_t"))
    return winner.join(best, GROUP).join(nb_default, GROUP).join(nb_tuned, GROUP).select(
        F.col("model_version").alias("winner_version"),
        "pr_auc",
        F.col("best_t").alias("best_threshold_f2"),
        F.col("nb_d").alias("net_benefit_default"),
        F.col("nb_t").alias("net_benefit_tuned"),
        F.when(F.col("nb_t") > F.col("nb_d"), F.col("best_t")).otherwise(F.lit(0.5)).alias("final_threshold"),
    )


def champion_model_selection(spark: SparkSession, data_dir: str, false_alert_cost: float = 25.0) -> DataFrame:
    """Winner by PR-AUC, its F2-best threshold, and the deployed threshold by net benefit."""
    return champion_of(common_scored(spark, data_dir), false_alert_cost)


# DuckDB statements over the raw tables for the fixed evaluation results of
# the default version, written as brute force (one comparison per threshold).
SCORED_SET_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
labels AS (
    SELECT trans_num, is_fraud,
           round_even(amt * CAST(1.37 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS amount_cad
    FROM ranked WHERE rn_ = 1
),
last_run AS (
    SELECT arg_max(run_id, scored_at) AS run_id FROM model_scores WHERE model_version = 'gbt_2020_06'
),
run_rows AS (
    SELECT DISTINCT trans_num, fraud_prob FROM model_scores
    WHERE model_version = 'gbt_2020_06' AND run_id = (SELECT run_id FROM last_run) AND fraud_prob IS NOT NULL
),
s AS (
    SELECT r.trans_num, l.is_fraud, r.fraud_prob, l.amount_cad FROM run_rows r JOIN labels l USING (trans_num)
)
"""

CONFUSION_MATRIX_SQL = SCORED_SET_SQL + """
SELECT count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 0) AS tn,
       count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 0) AS fp,
       count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 1) AS fn,
       count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 1) AS tp
FROM s
"""

PRECISION_RECALL_FBETA_SQL = SCORED_SET_SQL + """
, c AS (
    SELECT count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 0) AS fp,
           count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 1) AS fn,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 1) AS tp
    FROM s
)
SELECT CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2
FROM c
"""

AVERAGE_PRECISION_SQL = SCORED_SET_SQL + """
, pts AS (
    SELECT fraud_prob, count(*) AS n, sum(is_fraud) AS pos FROM s GROUP BY fraud_prob
),
cum AS (
    SELECT pos, sum(n) OVER (ORDER BY fraud_prob DESC) AS alerts, sum(pos) OVER (ORDER BY fraud_prob DESC) AS tp FROM pts
)
SELECT CASE WHEN (SELECT sum(is_fraud) FROM s) > 0
            THEN sum(pos / (SELECT sum(is_fraud) FROM s) * tp / alerts) END AS average_precision,
       (SELECT sum(is_fraud) FROM s) / (SELECT count(*) FROM s) AS prevalence
FROM cum
"""

ROC_AUC_SQL = SCORED_SET_SQL + """
, p AS (SELECT fraud_prob FROM s WHERE is_fraud = 1),
q AS (SELECT fraud_prob FROM s WHERE is_fraud = 0)
SELECT (SELECT sum(CASE WHEN p.fraud_prob > q.fraud_prob THEN 1.0 WHEN p.fraud_prob = q.fraud_prob THEN 0.5 ELSE 0 END)
        FROM p, q) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) AS roc_auc
"""

THRESHOLD_SWEEP_SQL = SCORED_SET_SQL + """
, grid AS (SELECT (10 + 5 * i) / 1000.0 AS threshold FROM range(178) t(i)),
c AS (
    SELECT g.threshold,
           count(*) FILTER (WHERE s.fraud_prob >= g.threshold AND s.is_fraud = 1) AS tp,
           count(*) FILTER (WHERE s.fraud_prob >= g.threshold AND s.is_fraud = 0) AS fp,
           count(*) FILTER (WHERE s.fraud_prob < g.threshold AND s.is_fraud = 1) AS fn
    FROM grid g, s GROUP BY g.threshold
)
SELECT threshold,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
       (tp + fp)::BIGINT AS alerts
FROM c ORDER BY threshold
"""

BUSINESS_COST_SQL = SCORED_SET_SQL + """
, c AS (
    SELECT count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 0) AS fp,
           count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 1) AS fn,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 1) AS tp,
           avg(amount_cad) FILTER (WHERE is_fraud = 1) AS a
    FROM s
)
SELECT 0.5::DOUBLE AS threshold, a AS mean_fraud_amount, fn * a AS missed_cost, fp * 25.0 AS false_alert_cost,
       fn * a + fp * 25.0 AS total_cost, tp * a AS saving, tp * a - fn * a - fp * 25.0 AS net_benefit
FROM c
"""

CLASSIFICATION_REPORT_SQL = SCORED_SET_SQL + """
, c AS (
    SELECT count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 0)::DOUBLE AS tn,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 0)::DOUBLE AS fp,
           count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 1)::DOUBLE AS fn,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 1)::DOUBLE AS tp
    FROM s
),
m AS (
    SELECT *, tn + fp + fn + tp AS total,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
    FROM c
),
f AS (
    SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
              CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
              (tp + fn) / total AS w1, (tn + fp) / total AS w0
    FROM m
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (tp + tn) / total, total::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total::BIGINT FROM f
UNION ALL SELECT 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, total::BIGINT FROM f
"""

PR_CURVE_SQL = SCORED_SET_SQL + """
, pts AS (SELECT fraud_prob AS threshold FROM s GROUP BY fraud_prob)
SELECT p.threshold,
       count(*) FILTER (WHERE s.fraud_prob >= p.threshold AND s.is_fraud = 1) / count(*) FILTER (WHERE s.fraud_prob >= p.threshold) AS precision,
       CASE WHEN sum(s.is_fraud) > 0 THEN count(*) FILTER (WHERE s.fraud_prob >= p.threshold AND s.is_fraud = 1) / sum(s.is_fraud) ELSE 0 END AS recall,
       count(*) FILTER (WHERE s.fraud_prob >= p.threshold)::BIGINT AS alerts,
       sum(s.is_fraud) / count(*) AS no_skill
FROM pts p, s GROUP BY p.threshold ORDER BY p.threshold
"""

BEST_THRESHOLD_SQL = THRESHOLD_SWEEP_SQL.replace("FROM c ORDER BY threshold", "FROM c ORDER BY f2 DESC, threshold LIMIT 1")

PROBABILITY_HISTOGRAM_SQL = SCORED_SET_SQL + """
, r AS (
    SELECT is_fraud AS label, count(*) AS label_rows,
           CASE WHEN min(fraud_prob) = max(fraud_prob) THEN min(fraud_prob) - 0.5 ELSE min(fraud_prob) END AS lo,
           CASE WHEN min(fraud_prob) = max(fraud_prob) THEN max(fraud_prob) + 0.5 ELSE max(fraud_prob) END AS hi
    FROM s GROUP BY is_fraud
),
g AS (SELECT r.*, (hi - lo) / 60 AS w, b AS bin FROM r, range(1, 61) t(b)),
x AS (
    SELECT s.is_fraud AS label, least(CAST(floor((s.fraud_prob - r.lo) / ((r.hi - r.lo) / 60)) AS INTEGER) + 1, 60) AS bin
    FROM s JOIN r ON s.is_fraud = r.label
)
SELECT g.label::INTEGER AS label, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * g.w AS bin_start, g.lo + g.bin * g.w AS bin_end,
       count(x.bin)::BIGINT AS rows, count(x.bin) / (g.label_rows * g.w) AS density
FROM g LEFT JOIN x ON x.label = g.label AND x.bin = g.bin
GROUP BY g.label, g.bin, g.lo, g.w, g.label_rows ORDER BY g.label, g.bin
"""

_COMMON_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
labels AS (SELECT trans_num, is_fraud FROM ranked WHERE rn_ = 1),
last_run AS (SELECT model_version, arg_max(run_id, scored_at) AS run_id FROM model_scores GROUP BY model_version),
rows_ AS (
    SELECT DISTINCT s.model_version, s.trans_num, s.fraud_prob FROM model_scores s JOIN last_run USING (model_version, run_id)
    WHERE s.fraud_prob IS NOT NULL
),
scored AS (SELECT r.*, l.is_fraud FROM rows_ r JOIN labels l USING (trans_num)),
common AS (SELECT trans_num FROM scored GROUP BY trans_num HAVING count(DISTINCT model_version) = 3),
s AS (SELECT * FROM scored WHERE trans_num IN (SELECT trans_num FROM common)),
pts AS (SELECT model_version, fraud_prob, count(*) AS n, sum(is_fraud) AS pos FROM s GROUP BY 1, 2),
cum AS (
    SELECT *, sum(n) OVER (PARTITION BY model_version ORDER BY fraud_prob DESC) AS alerts,
              sum(pos) OVER (PARTITION BY model_version ORDER BY fraud_prob DESC) AS tp,
              sum(pos) OVER (PARTITION BY model_version) AS P
    FROM pts
),
ap AS (SELECT model_version, sum(pos / P * tp / alerts) AS ap FROM cum GROUP BY 1),
auc AS (
    SELECT a.model_version, sum(CASE WHEN a.fraud_prob > b.fraud_prob THEN 1.0 WHEN a.fraud_prob = b.fraud_prob THEN 0.5 ELSE 0 END)
           / (count(*)) AS auc
    FROM s a JOIN s b ON a.model_version = b.model_version AND a.is_fraud = 1 AND b.is_fraud = 0 GROUP BY 1
),
cm AS (
    SELECT model_version,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE fraud_prob >= 0.5 AND is_fraud = 0)::DOUBLE AS fp,
           count(*) FILTER (WHERE fraud_prob < 0.5 AND is_fraud = 1)::DOUBLE AS fn
    FROM s GROUP BY 1
),
per AS (
    SELECT cm.model_version, list_position(['logreg_2020_06', 'forest_2020_06', 'gbt_2020_06'], cm.model_version) - 1 AS o,
           round_even(ap.ap * 10000, 0) / 10000 AS pr_auc, round_even(auc.auc * 10000, 0) / 10000 AS roc_auc,
           round_even(CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END * 10000, 0) / 10000 AS f2_score,
           round_even(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END * 10000, 0) / 10000 AS precision,
           round_even(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END * 10000, 0) / 10000 AS recall
    FROM cm JOIN ap USING (model_version) JOIN auc USING (model_version)
),
ranked_versions AS (
    SELECT *, min(o) FILTER (WHERE pr_auc = (SELECT max(pr_auc) FROM per)) OVER () AS first_best,
           max(pr_auc) FILTER (WHERE o = 0) OVER () AS baseline
    FROM per
)
"""

MODEL_COMPARISON_SQL = _COMMON_SQL + """
SELECT model_version, pr_auc, roc_auc, f2_score, precision, recall,
       CASE WHEN o = first_best THEN 1 ELSE 0 END AS is_winner, round_even((pr_auc - baseline) * 10000, 0) / 10000 AS pr_auc_gain
FROM ranked_versions ORDER BY o
"""

THRESHOLD_COMPARISON_SQL = SCORED_SET_SQL + """
, grid AS (SELECT (10 + 5 * i) / 1000.0 AS threshold FROM range(178) t(i)),
sweep AS (
    SELECT g.threshold,
           count(*) FILTER (WHERE s.fraud_prob >= g.threshold AND s.is_fraud = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE s.fraud_prob >= g.threshold AND s.is_fraud = 0)::DOUBLE AS fp,
           count(*) FILTER (WHERE s.fraud_prob < g.threshold AND s.is_fraud = 1)::DOUBLE AS fn
    FROM grid g, s GROUP BY g.threshold
),
best AS (
    SELECT threshold FROM sweep
    ORDER BY CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END DESC, threshold LIMIT 1
),
settings AS (SELECT 'default' AS setting, 0.5::DOUBLE AS threshold, 0 AS o UNION ALL SELECT 'tuned', threshold, 1 FROM best),
a AS (SELECT avg(amount_cad) FILTER (WHERE is_fraud = 1) AS a FROM s),
c AS (
    SELECT st.setting, st.o, st.threshold,
           count(*) FILTER (WHERE s.fraud_prob >= st.threshold AND s.is_fraud = 1) AS tp,
           count(*) FILTER (WHERE s.fraud_prob >= st.threshold AND s.is_fraud = 0) AS fp,
           count(*) FILTER (WHERE s.fraud_prob < st.threshold AND s.is_fraud = 1) AS fn
    FROM settings st, s GROUP BY st.setting, st.o, st.threshold
),
m AS (
    SELECT c.*, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
           CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
           tp * (SELECT a FROM a) - fn * (SELECT a FROM a) - fp * 25.0 AS net_benefit
    FROM c
)
SELECT t.setting, t.threshold, t.precision, t.recall, t.f2, t.tp::BIGINT AS tp, t.fp::BIGINT AS fp, t.fn::BIGINT AS fn, t.net_benefit,
       CASE WHEN t.o = 1 THEN (t.tp - d.tp)::BIGINT END AS delta_tp,
       CASE WHEN t.o = 1 THEN (t.fp - d.fp)::BIGINT END AS delta_fp,
       CASE WHEN t.o = 1 THEN (t.fn - d.fn)::BIGINT END AS delta_fn,
       CASE WHEN t.o = 1 THEN t.net_benefit - d.net_benefit END AS delta_net_benefit
FROM m t, (SELECT * FROM m WHERE o = 0) d
ORDER BY t.o
"""
