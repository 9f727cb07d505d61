"""Published model scores: last run per version, labels, and the scored set.

A model version may be scored several times; only its last run (latest
``scored_at``) counts. The run is picked by a scalar subquery, so the filter on
``run_id`` and ``model_version`` reaches the Parquet scan. Labels come from the
kept transaction rows (first record per ``trans_num``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.functions.expr import np_round
from fraudlens.operators.clean import dedup_keep_first


def kept_labels(card_txns: DataFrame) -> DataFrame:
    """``trans_num``, ``row_id``, ``is_fraud``, ``amount_cad``, event time of each kept transaction."""
    kept = dedup_keep_first(card_txns.select("trans_num", "row_id", "is_fraud", "amt", "trans_date_trans_time"))
    return kept.select(
        "trans_num", "row_id", "is_fraud", np_round(F.col("amt") * F.lit(L.USD_TO_CAD), 2).alias("amount_cad"),
        "trans_date_trans_time",
    )


def last_run_id(scores: DataFrame, version: str) -> Column:
    """The run of ``version`` with the latest ``scored_at``, of several the highest, as a scalar."""
    latest = F.max(F.struct("scored_at", "run_id"))["run_id"]
    return scores.filter(F.col("model_version") == version).agg(latest.alias("r")).scalar()


def last_run_rows(scores: DataFrame, version: str) -> DataFrame:
    """Rows of the version's last run, repeats once, null probabilities dropped."""
    run = last_run_id(scores, version)
    rows = scores.filter((F.col("model_version") == version) & (F.col("run_id") == run))
    return rows.dropDuplicates(["trans_num"]).filter(F.col("fraud_prob").isNotNull())


def scored_set(scores: DataFrame, labels: DataFrame, version: str) -> DataFrame:
    """Last-run scores of ``version`` joined to kept transactions: ``trans_num, is_fraud, fraud_prob, amount_cad``."""
    rows = last_run_rows(scores, version).select("trans_num", "fraud_prob", "run_id", "scored_at")
    return rows.join(labels.select("trans_num", "is_fraud", "amount_cad", "row_id"), "trans_num", "inner")


def prediction_columns(prob: Column) -> list[Column]:
    """Published columns from a probability: 6-dp decimal, flag at 0.50 and tier, from the unrounded value."""
    return [
        prob.cast("decimal(8,6)").alias("ml_fraud_prob"),
        F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("ml_fraud_flag"),
        C.ml_risk_tier(prob).alias("ml_risk_tier"),
    ]


def run_predictions(scores: DataFrame, labels: DataFrame, version: str, run_id: int) -> DataFrame:
    """The predictions-table rows of one run: repeats once, null probabilities and orphans left out."""
    rows = (
        scores.filter((F.col("model_version") == version) & (F.col("run_id") == run_id))
        .dropDuplicates(["trans_num"])
        .filter(F.col("fraud_prob").isNotNull())
    )
    joined = rows.join(labels.select("trans_num", "is_fraud", "row_id"), "trans_num", "inner")
    return joined.select(
        ((F.col("run_id") * F.lit(2**40)) + F.col("row_id") + 1).cast("bigint").alias("prediction_id"),
        "trans_num",
        F.col("is_fraud").cast("int"),
        *prediction_columns(F.col("fraud_prob")),
        "model_version",
        "scored_at",
    )


def judged_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per received score with its ``copies`` and its ``outcome``.

    The outcome is the first that applies: ``null`` (no probability),
    ``orphan`` (no such transaction), ``superseded`` (the version has a later
    run) or ``loaded``.
    """
    received = scores.groupBy("model_version", "run_id", "trans_num").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("fraud_prob").alias("fraud_prob")
    )
    # One row per model version.
    last = scores.groupBy("model_version").agg(F.max(F.struct("scored_at", "run_id"))["run_id"].alias("last_run"))
    known = labels.select("trans_num", F.lit(True).alias("known"))
    outcome = (
        F.when(F.col("fraud_prob").isNull(), "null")
        .when(F.col("known").isNull(), "orphan")
        .when(F.col("run_id") != F.col("last_run"), "superseded")
        .otherwise("loaded")
    )
    return received.join(last, "model_version").join(known, "trans_num", "left").select(
        "run_id", "trans_num", "fraud_prob", outcome.alias("outcome"), "copies", "model_version"
    )


def run_accounts(judged: DataFrame) -> DataFrame:
    """Per run: every received row under one of ``repeated``, ``null``, ``orphan``, ``superseded`` and ``loaded``."""
    outcomes = ["null", "orphan", "superseded", "loaded"]
    return (
        judged.groupBy("model_version", "run_id")
        .agg(
            F.sum("copies").alias("received_rows"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *[F.count_if(F.col("outcome") == o).alias(f"{o}_rows") for o in outcomes],
        )
        .orderBy("model_version", "run_id")
    )
