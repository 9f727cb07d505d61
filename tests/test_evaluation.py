"""Evaluation of published scores against brute-force DuckDB statements and worked examples."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import metrics as M
from fraudlens.plans import evaluation as E
from tests.oracle import assert_matches, duck

CASES = [
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL, False),
    (E.precision_recall_fbeta, E.PRECISION_RECALL_FBETA_SQL, False),
    (E.average_precision, E.AVERAGE_PRECISION_SQL, False),
    (E.roc_auc, E.ROC_AUC_SQL, False),
    (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL, True),
    (E.business_cost, E.BUSINESS_COST_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, sf001, query, sql, ordered):
    assert_matches(query(spark, sf001), duck(sf001, sql), ordered=ordered, tol=1e-9)


def small(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "is_fraud int, fraud_prob double")


def test_average_precision_and_roc_worked_example(spark):
    df = small(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ap = M.average_precision(df).collect()[0]
    assert ap["average_precision"] == pytest.approx(0.8333333, abs=1e-6)
    assert ap["prevalence"] == pytest.approx(0.5)
    assert M.roc_auc(df).collect()[0]["roc_auc"] == pytest.approx(0.75)


def test_curves_of_unrounded_scores(spark):
    """Ties, scores at and outside the ends, and a group without a name, against comparing all pairs."""
    rng = random.Random(11)
    ends = [0.0, 1.0, 1e-300, 1e-9, 1 - 1e-16, -0.5, 1.5, 0.5]
    rows = [(g, int(rng.random() < 0.3), rng.choice([rng.random() ** 9, rng.choice(ends)])) for g in ("a", None) for _ in range(400)]
    df = spark.createDataFrame(rows, "model string, is_fraud int, fraud_prob double")
    ap = {r.model: r.average_precision for r in M.average_precision(df, groups=["model"]).collect()}
    auc = {r.model: r.roc_auc for r in M.roc_auc(df, groups=["model"]).collect()}
    for model in ("a", None):
        hits = [p for g, y, p in rows if g == model and y]
        misses = [p for g, y, p in rows if g == model and not y]
        wins = sum((h > m) + 0.5 * (h == m) for h in hits for m in misses)
        assert auc[model] == pytest.approx(wins / len(hits) / len(misses), abs=1e-12)
        precision = [sum(x >= h for x in hits) / sum(x >= h for x in hits + misses) for h in hits]
        assert ap[model] == pytest.approx(sum(precision) / len(hits), abs=1e-12)


def test_scores_spread_over_ranges(spark):
    """Near 0, where a fraud model puts most rows, no range holds many of the scores."""
    scores = spark.range(20_000).select(F.pow((F.col("id") + 1) / 20_001.0, F.lit(6.0)).alias("p"))
    ranges = scores.groupBy(M.score_range(F.col("p")).alias("range")).agg(F.count("p").alias("n"), F.min("p").alias("low"), F.max("p").alias("high"))
    found = ranges.orderBy("range").collect()
    assert max(r.n for r in found) < 100
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_published_confusion_counts_give_published_rates(spark):
    counts = spark.createDataFrame([(254908, 2889, 55, 1483)], "tn long, fp long, fn long, tp long")
    r = M.prf(counts).collect()[0]
    assert round(r["precision"], 4) == 0.3392
    assert round(r["recall"], 4) == 0.9642
    assert round(r["f2"], 4) == 0.7046


def test_business_cost_published_net_benefit(spark):
    a = 727.10323
    rows = [(1, 0.9, a)] * 1483 + [(1, 0.1, a)] * 55 + [(0, 0.9, 0.0)] * 2889
    df = spark.createDataFrame(rows, "is_fraud int, fraud_prob double, amount_cad double")
    r = M.business_cost(df, 0.5).collect()[0]
    assert r["net_benefit"] == pytest.approx(966078.41, abs=0.01)


def test_sweep_alerts_never_rise_and_ties_at_grid_points(spark):
    # Scores exactly on grid thresholds must be flagged at that threshold.
    df = small(spark, [1, 0, 1, 0, 0], [0.5, 0.5, 0.895, 0.01, 0.0])
    sweep = M.threshold_sweep(spark, df).collect()
    assert len(sweep) == 178
    alerts = [r["alerts"] for r in sweep]
    assert all(a >= b for a, b in zip(alerts, alerts[1:]))
    by_t = {round(r["threshold"], 3): r["alerts"] for r in sweep}
    assert by_t[0.5] == 3 and by_t[0.505] == 1 and by_t[0.895] == 1 and by_t[0.01] == 4


def test_histogram_keeps_all_bins_and_counts(spark):
    df = small(spark, [0, 0, 0, 1], [0.0, 0.5, 1.0, 0.7])
    h = M.probability_histogram(df, 60).collect()
    assert len(h) == 120
    assert sum(r["rows"] for r in h if r["label"] == 0) == 3
    top = [r for r in h if r["label"] == 0 and r["bin"] == 60][0]
    assert top["rows"] == 1
    assert sum(r["rows"] for r in h if r["label"] == 1) == 1


def test_classification_report_rows(spark):
    counts = spark.createDataFrame([(90, 5, 2, 3)], "tn long, fp long, fn long, tp long")
    rep = {r["label"]: r for r in M.classification_report(counts).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep["1"]["precision"] == pytest.approx(3 / 8)
    assert rep["accuracy"]["f1"] == pytest.approx(93 / 100)
    assert rep["accuracy"]["precision"] is None
    assert F is not None
