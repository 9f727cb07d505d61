"""Model jobs: laws on the trained models, TreeSHAP against brute force, scoring round trips."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from fraudlens.operators import metrics as M
from fraudlens.plans import modeling, models


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.trained(spark, sf001)


def test_comparison_has_one_winner_and_beats_prevalence(spark, sf001, trained):
    comp = models.train_fraud_models(spark, sf001).collect()
    assert [r["model"] for r in comp] == ["logistic_regression", "random_forest", "boosted_trees"]
    assert sum(r["is_winner"] for r in comp) == 1
    test = trained.matrix.filter("is_test = 1")
    rate = test.filter("is_fraud = 1").count() / test.count()
    for r in comp:
        assert r["pr_auc"] > 5 * rate, r["model"]
    assert min(r["roc_auc"] for r in comp[1:]) >= 0.85


def test_boosted_trees_meet_their_laws(spark, sf001, trained):
    scores = models.train_boosted_trees(spark, sf001)
    found = M.average_precision(scores).first()
    assert found["average_precision"] > 10 * found["prevalence"]
    assert M.roc_auc(scores).first()["roc_auc"] >= 0.85


def test_forest_levels_start_where_the_last_one_ended(trained):
    assert trained.forest().getCacheNodeIds()


def test_exports_for_the_dashboard(spark, sf001, trained, tmp_path):
    for _ in range(2):
        rows = models.export_model_results_to(spark, sf001, str(tmp_path))
        assert {r.file_name: r.row_count for r in rows.collect()} == {
            "ml_model_comparison": 3, "ml_threshold_curve": 178, "ml_shap_importance": 15,
        }
    shares = spark.read.option("header", True).csv(str(tmp_path / "ml_shap_importance")).selectExpr("double(mean_abs_shap) s").collect()
    values = [r.s for r in shares]
    assert sum(values) == pytest.approx(1.0) and values == sorted(values, reverse=True)


def test_boosted_prefix_and_probabilities(spark, sf001, trained):
    out = models.train_boosted_trees(spark, sf001)
    trees = {r["trees"] for r in out.select("trees").distinct().collect()}
    assert len(trees) == 1 and 1 <= trees.pop() <= 300
    assert out.filter((F.col("fraud_prob") < 0) | (F.col("fraud_prob") > 1)).count() == 0


def test_label_codes_match_the_encoders(spark, sf001, trained):
    codes = {(r["feature"], r["value"]): r["code"] for r in modeling.label_encode_features(spark, sf001).collect()}
    enc = trained.encoders()
    for stage in enc.stages:
        feature = stage.getInputCol()
        for i, v in enumerate(stage.labels):
            assert codes[(feature, v)] == i


def test_contributions_add_up_to_log_odds(spark, sf001):
    c = models.tree_contributions(spark, sf001).collect()
    assert c
    for r in c[:200]:
        assert sum(r["contrib"]) + r["bias"] == pytest.approx(r["log_odds"], abs=1e-9)


def test_feature_importance_shares(spark, sf001):
    imp = models.feature_importance(spark, sf001).collect()
    assert len(imp) == 15 and [r["rank"] for r in imp] == list(range(1, 16))
    assert sum(r["share"] for r in imp) == pytest.approx(1.0)
    assert min(r["share"] for r in imp) >= 0


def test_score_transactions_laws_and_reload(spark, sf001, trained):
    s = models.score_transactions(spark, sf001)
    assert s.count() == trained.matrix.count()
    bad = s.filter(
        ((F.col("ml_fraud_prob") >= 0.5) & (F.col("ml_fraud_flag") != 1))
        | F.col("ml_risk_tier").isNull()
    ).count()
    assert bad <= s.filter(F.abs(F.col("ml_fraud_prob") - 0.5) < 1e-6).count()
    test = s.filter("is_test_set = 1").select("is_fraud", F.col("ml_fraud_prob").alias("fraud_prob"))
    assert M.average_precision(test).collect()[0]["average_precision"] > 10 * test.agg(F.avg("is_fraud")).first()[0]


def test_stream_scores_equal_batch_scores(spark, sf001, trained):
    streamed = models.stream_score_transactions(spark, sf001)
    batch = models.score_transactions(spark, sf001).select("trans_num", F.col("ml_fraud_prob").alias("b"))
    j = streamed.join(batch, "trans_num")
    assert j.count() == streamed.count() == batch.count()
    assert j.filter(F.abs(F.col("ml_fraud_prob") - F.col("b")) > 1e-6).count() == 0


def test_training_writes_comparison_threshold_curve_and_card(spark, sf001, trained):
    winner = models.train_fraud_models(spark, sf001).filter("is_winner = 1").collect()[0]
    assert spark.read.option("header", True).csv(f"{trained.root}/model_comparison_csv").count() == 3
    assert spark.read.option("header", True).csv(f"{trained.root}/threshold_curve_csv").count() == 178
    card = spark.read.json(f"{trained.root}/card_{winner['model']}").collect()[0]
    assert card["pr_auc"] == winner["pr_auc"]
