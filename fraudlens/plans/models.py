"""Model jobs: training, comparison, batch scoring and publication, explanations, model card.

The three models are trained once per application and input folder (the
fitted encoders, models and test scores are written under the checkpoint
folder); every query below reads those saved artefacts. Explanations are of the
boosted trees and train only these.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.functions import lookups as L
from fraudlens.ml import explain as X
from fraudlens.ml import score as S
from fraudlens.ml import train as TR
from fraudlens.ml.smote import smote
from fraudlens.operators.clean import dedup_keep_first
from fraudlens.operators.metrics import threshold_sweep
from fraudlens.plans import evaluation, publish
from fraudlens.plans.pipeline import star_for
from fraudlens.session import join_path, new_work_dir
from fraudlens.sources import csv_io, tables, warehouse
from fraudlens.streaming import score as stream_score

CHAMPION_VERSION = "champion"


def trained(spark: SparkSession, data_dir: str) -> TR.Trained:
    star = star_for(spark, data_dir)
    return TR.trained_for(spark, data_dir, star.processed, star.features)


def boosted(spark: SparkSession, data_dir: str) -> TR.Boosted:
    return TR.boosted_for(spark, data_dir, star_for(spark, data_dir).features)


def _test_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return trained(spark, data_dir).test_scores.filter(F.col("model") == model).select("trans_num", "is_fraud", "fraud_prob")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period fraud probabilities of the class-weighted logistic regression."""
    return _test_scores(spark, data_dir, "logistic_regression")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period fraud probabilities of the random forest trained on SMOTE-grown rows."""
    return _test_scores(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period fraud probabilities of the early-stopped boosted trees, with the trees kept."""
    t = trained(spark, data_dir)
    return _test_scores(spark, data_dir, "boosted_trees").withColumn("trees", F.lit(t.gbt_trees).cast("int"))


def train_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models compared on the test period; the best PR-AUC wins.

    The comparison, the winner's threshold curve and its model card are written next to the models.
    """
    t = trained(spark, data_dir)
    comparison = TR.comparison(t)
    scores = t.test_scores.withColumnRenamed("model", "model_version").join(t.matrix.select("trans_num", "amount_cad"), "trans_num")
    champion = evaluation.champion_of(scores, versions=TR.MODEL_NAMES).collect()[0]
    of_winner = scores.filter(F.col("model_version") == champion["winner_version"])
    csv_io.write_csv(comparison, join_path(t.root, "model_comparison_csv"))
    csv_io.write_csv(threshold_sweep(spark, of_winner), join_path(t.root, "threshold_curve_csv"))
    write_card(spark, t.matrix, t.root, comparison.filter(F.col("is_winner") == 1).collect()[0], champion)
    return comparison


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic frauds up to 30% of the legitimate count, features unpacked."""
    _, matrix = TR.matrix_for(spark, data_dir, star_for(spark, data_dir).features)
    p = TR.Params()
    grown = smote(matrix.filter(F.col("is_test") == 0), ratio=p.smote_ratio, k=p.smote_k, seed=p.seed)
    arr = vector_to_array("features")
    return grown.select(
        "trans_num", "is_fraud", "synthetic", *[arr[i].alias(f) for i, f in enumerate(L.MODEL_FEATURES)]
    )


def publish_scores(spark: SparkSession, data_dir: str, scores: DataFrame, number: str, version: str) -> int:
    """Put scored rows in the predictions table, in the place of the version's earlier ones.

    ``number`` names a column that is unique among the rows.
    """
    table = publish.predictions_table(spark, data_dir)
    rows = scores.select(
        warehouse.own_prediction_id(spark, table, version, F.col(number)).alias("prediction_id"),
        "trans_num", "is_fraud", F.col("ml_fraud_prob").cast("decimal(8,6)").alias("ml_fraud_prob"),
        "ml_fraud_flag", "ml_risk_tier", F.lit(version).alias("model_version"), F.localtimestamp().alias("scored_at"),
    )
    loaded = warehouse.replace_version(spark, table, rows, version)
    publish.refresh_catalog(spark, data_dir)
    return loaded


def score_transactions_of(spark: SparkSession, data_dir: str, version: str = CHAMPION_VERSION) -> DataFrame:
    """Every kept transaction scored by the winner, published and exported; returns the scores."""
    t = trained(spark, data_dir)
    out = new_work_dir(spark, "scored")
    S.score_all(spark, t, version).write.parquet(out)
    scores = spark.read.parquet(out)
    publish_scores(spark, data_dir, scores.join(t.matrix.select("trans_num", "transaction_id"), "trans_num"), "transaction_id", version)
    csv_io.write_csv(scores, join_path(t.root, "predictions_csv"))
    return scores


BACKFILL_VERSION = "champion_backfill"


def score_missing_transactions(
    spark: SparkSession, data_dir: str, version: str = BACKFILL_VERSION, model_root: str | None = None
) -> DataFrame:
    """Score the transactions that no run of the score feed covers, and add them to the predictions table.

    The champion, its encoders and the training statistics are loaded from
    ``model_root``, where an earlier application may have saved them. Without
    one, the models of this application are used.
    """
    t = TR.load_trained(spark, model_root or trained(spark, data_dir).root)
    published = publish.replace_model_version(spark, data_dir).select("trans_num")
    missing = dedup_keep_first(tables.card_txns(spark, data_dir)).join(published, "trans_num", "left_anti")
    feats = stream_score.stream_features(missing, tables.city_pool(spark, data_dir), tables.merchant_pool(spark, data_dir), t.root)
    out = new_work_dir(spark, "missing-scores")
    stream_score.score_rows(spark, t, feats, t.winner, ["row_id"]).withColumn("model_version", F.lit(version)).write.parquet(out)
    scores = spark.read.parquet(out)
    publish_scores(spark, data_dir, scores, "row_id", version)
    return scores.drop("row_id")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept transaction: the champion's probability, flag, tier, version and test flag."""
    return score_transactions_of(spark, data_dir)


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sampled row: TreeSHAP contributions per feature and bias, in log-odds."""
    return X.row_contributions(spark, boosted(spark, data_dir)).drop("x")


def _contribs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = boosted(spark, data_dir)
    path = join_path(t.root, "contributions")
    X.row_contributions(spark, t).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute contribution per feature over the explanation sample, ranked, with shares."""
    return X.feature_importance(_contribs(spark, data_dir))


def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form contribution data for a summary plot."""
    return X.contribution_summary(_contribs(spark, data_dir))


def explain_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-probability sampled transaction explained feature by feature."""
    return X.explain_top_risk(_contribs(spark, data_dir))


EXPORTS = {
    "ml_model_comparison": "model_version string, pr_auc double, roc_auc double, f2_score double, precision double, recall double",
    "ml_threshold_curve": "threshold double, precision double, recall double, f2 double, alerts bigint",
    "ml_shap_importance": "feature string, mean_abs_shap double",
}


def export_model_results_to(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    """Write the comparison of the published models, the winner's threshold curve and the feature
    importance as one headered text file each under ``location``, in the place of earlier ones."""
    comparison = evaluation.model_comparison(spark, data_dir)
    winner = comparison.filter(F.col("is_winner") == 1).first()["model_version"]
    frames = {
        "ml_model_comparison": comparison,
        "ml_threshold_curve": evaluation.threshold_sweep(spark, data_dir, winner).orderBy("threshold"),
        "ml_shap_importance": feature_importance(spark, data_dir).orderBy("rank").withColumn("mean_abs_shap", F.col("share")),
    }
    rows = []
    for name, columns in EXPORTS.items():
        schema = StructType.fromDDL(columns)
        path = join_path(location, name)
        csv_io.write_csv(frames[name].select(*schema.names).coalesce(1), path)
        rows.append((name, spark.read.options(**csv_io.CSV_OPTIONS).csv(path).columns, csv_io.read_csv(spark, path, schema).count()))
    return spark.createDataFrame(rows, "file_name string, column_names array<string>, row_count bigint")


def export_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three text files of the dashboard's model page, written next to the models: names, columns and rows."""
    return export_model_results_to(spark, data_dir, join_path(boosted(spark, data_dir).root, "dashboard"))


CARD_FIELDS = (
    "model_name string, trained_on date, train_period string, test_period string, train_rows bigint, test_rows bigint, "
    "feature_count int, features array<string>, pr_auc double, roc_auc double, f2_score double, "
    "best_threshold_f2 double, final_threshold double, threshold_reason string, seed int"
)


def write_card(spark: SparkSession, split: DataFrame, root: str, metrics: Row, champion: Row) -> DataFrame:
    """The record of the winning model, also written as JSON under ``root``.

    ``split`` has the transactions' ``trans_date_trans_time`` and ``is_test``.
    """
    day = "yyyy-MM-dd"
    periods = split.groupBy("is_test").agg(
        F.concat_ws(
            " to ", F.date_format(F.min("trans_date_trans_time"), day), F.date_format(F.max("trans_date_trans_time"), day)
        ).alias("period"),
        F.count(F.lit(1)).alias("rows"),
    )
    per = {r["is_test"]: r for r in periods.collect()}
    tuned = champion["final_threshold"] == champion["best_threshold_f2"]
    card = {
        "model_name": champion["winner_version"],
        "trained_on": _dt.date.today(),
        "train_period": per[0]["period"],
        "test_period": per[1]["period"],
        "train_rows": per[0]["rows"],
        "test_rows": per[1]["rows"],
        "feature_count": len(L.MODEL_FEATURES),
        "features": list(L.MODEL_FEATURES),
        "pr_auc": metrics["pr_auc"],
        "roc_auc": metrics["roc_auc"],
        "f2_score": metrics["f2_score"],
        "best_threshold_f2": champion["best_threshold_f2"],
        "final_threshold": champion["final_threshold"],
        "threshold_reason": "best F2 score, with a higher net benefit than 0.50" if tuned else "tuning did not raise the net benefit over 0.50",
        "seed": L.SEED,
    }
    record = spark.createDataFrame([card], CARD_FIELDS)
    record.coalesce(1).write.mode("overwrite").json(join_path(root, f"card_{champion['winner_version']}"))
    return record


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record describing the deployed model, the winner among the published versions.

    The JSON document lies in the folder of the warehouse with the predictions table.
    """
    scores = evaluation.common_scored(spark, data_dir)
    metrics = evaluation.model_comparison_of(scores).filter(F.col("is_winner") == 1).collect()[0]
    root = publish.predictions_table(spark, data_dir).removesuffix("/ml_predictions")
    return write_card(spark, publish.split_flags(spark, data_dir), root, metrics, evaluation.champion_of(scores).collect()[0])


STREAM_VERSION = "champion_stream"


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole raw feed streamed through the saved champion, one row per transaction."""
    t = trained(spark, data_dir)
    root = new_work_dir(spark, "stream-score")
    sink = join_path(root, "scores")
    source, options = tables.stream_source(data_dir, "card_txns")
    stream_score.run_stream_scoring(
        spark, t, t.winner, source, sink, join_path(root, "checkpoint"),
        tables.city_pool(spark, data_dir), tables.merchant_pool(spark, data_dir), options=options,
    )
    scores = spark.read.parquet(sink)
    publish_scores(spark, data_dir, scores, "row_id", STREAM_VERSION)
    return scores.select(*stream_score.SCORE_COLUMNS)
