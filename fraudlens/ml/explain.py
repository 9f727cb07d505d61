"""Explanations of the boosted model: per-row contributions, global importance, top-risk waterfall."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.ml import trees as T
from fraudlens.ml import train as TR
from fraudlens.ml.prepare import explanation_sample_of


def sample_rows(trained: TR.Trained | TR.Boosted, n_legit: int = 3000, seed: int = L.SEED) -> DataFrame:
    """The explanation sample (all test frauds and up to ``n_legit`` legitimate test rows) with features."""
    sample = explanation_sample_of(trained.matrix, n_legit, seed)
    return sample.join(trained.matrix.select("trans_num", "features"), "trans_num", "inner")


def row_contributions(spark: SparkSession, trained: TR.Trained | TR.Boosted, rows: DataFrame | None = None) -> DataFrame:
    """``trans_num, is_fraud, test_position, x, contrib, bias, log_odds`` for the sampled rows."""
    rows = rows if rows is not None else sample_rows(trained)
    with_x = rows.withColumn("x", vector_to_array("features"))
    return T.contributions(spark, trained.ensemble, with_x, "x", keep=["trans_num", "is_fraud", "test_position", "x"])


def _long(contribs: DataFrame) -> DataFrame:
    feats = F.array(*[F.lit(f) for f in L.MODEL_FEATURES])
    return contribs.select(
        "trans_num", "is_fraud", "log_odds", "bias",
        F.posexplode(F.arrays_zip(F.col("x").alias("value"), F.col("contrib").alias("contribution"))).alias("i", "z"),
    ).select(
        "trans_num", "is_fraud", "log_odds", "bias", F.element_at(feats, F.col("i") + 1).alias("feature"),
        F.col("z.value").alias("feature_value"), F.col("z.contribution").alias("contribution"),
    )


def feature_importance(contribs: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature, its share of the total and its rank."""
    per = _long(contribs).groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    # Fifteen rows, one per feature: the windows rank features.
    total = F.sum("mean_abs_contribution").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), F.asc("feature")))
    return per.select(
        "feature", "mean_abs_contribution",
        F.coalesce(F.try_divide(F.col("mean_abs_contribution"), total), F.lit(0.0)).alias("share"),
        rank.cast("int").alias("rank"),
    ).orderBy("rank")


def contribution_summary(contribs: DataFrame) -> DataFrame:
    """Long form for a summary plot: row, feature, value, contribution and the feature's importance rank."""
    ranks = feature_importance(contribs).select("feature", "rank")
    return _long(contribs).join(F.broadcast(ranks), "feature", "inner").select(
        "trans_num", "is_fraud", "feature", "feature_value", "contribution", F.col("rank").alias("importance_rank")
    ).orderBy("importance_rank", "trans_num")


def explain_top_risk(contribs: DataFrame, top: int = 12) -> DataFrame:
    """The highest-probability sampled row: every feature's value, contribution and direction,
    with a waterfall (running log-odds from the bias) over the ``top`` largest contributions."""
    best = contribs.orderBy(F.desc("log_odds"), F.asc("trans_num")).limit(1)
    long = _long(best)
    order = Window.partitionBy("trans_num").orderBy(F.desc(F.abs("contribution")), F.asc("feature"))
    ranked = long.withColumn("step", F.row_number().over(order))
    running = Window.partitionBy("trans_num").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "trans_num", "is_fraud", "feature", "feature_value", "contribution",
        F.when(F.col("contribution") > 0, "towards fraud").otherwise("towards legitimate").alias("direction"),
        F.col("step").cast("int"),
        F.when(F.col("step") <= top, F.col("bias") + F.sum("contribution").over(running)).alias("waterfall_log_odds"),
        "bias", "log_odds",
        (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("fraud_prob"),
    ).orderBy("step")
