"""Model preparation: chronological split, feature codes and class weights.

The split orders kept transactions by event time, then ``transaction_id``.
Positions come from ``dense_index`` with minute buckets, so no task sorts more
than one minute of transactions and no global sort funnels through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.functions.expr import keyed_uniform
from fraudlens.operators.indexing import dense_index, minute_bucket

TRAIN_SHARE = 0.8
FIT_SHARE = 0.8


def with_time_position(df: DataFrame, ts: str = "trans_date_trans_time", tie: str = "transaction_id") -> DataFrame:
    """Add ``time_position``: 0-based rank in (event time, tie-break) order."""
    return dense_index(df, [ts, tie], minute_bucket(ts), "time_position")


def assign_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, fit_share: float = FIT_SHARE, tie: str = "transaction_id"
) -> DataFrame:
    """Add ``time_position``, ``is_test`` (last 20% by time) and ``is_fit`` (first 80% of train).

    Cut-offs are ``floor(share * n)`` computed from the row count.
    """
    pos = with_time_position(df, tie=tie)
    n = df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    n_train = F.floor(n * F.lit(train_share)).cast("bigint")
    n_fit = F.floor(n_train * F.lit(fit_share)).cast("bigint")
    return pos.withColumn("is_test", (F.col("time_position") >= n_train).cast("int")).withColumn(
        "is_fit", (F.col("time_position") < n_fit).cast("int")
    )


def split_name() -> F.Column:
    return F.when(F.col("is_test") == 1, "test").when(F.col("is_fit") == 1, "fit").otherwise("validation")


def split_summary(split: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    """Rows, frauds, fraud rate and time range of train, test, fit and validation."""
    per = split.groupBy(split_name().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_fraud") == 1).alias("frauds"),
        F.min(ts).alias("first_time"), F.max(ts).alias("last_time"),
    )
    fit_val = per.filter(F.col("part").isin("fit", "validation"))
    train = fit_val.agg(
        F.lit("train").alias("split"), F.sum("rows").alias("rows"), F.sum("frauds").alias("frauds"),
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )
    parts = per.select(F.col("part").alias("split"), "rows", "frauds", "first_time", "last_time")
    order = F.when(F.col("split") == "train", 0).when(F.col("split") == "test", 1).when(F.col("split") == "fit", 2).otherwise(3)
    return (
        train.unionByName(parts)
        .select(
            "split", F.col("rows").cast("bigint"), F.col("frauds").cast("bigint"),
            (F.col("frauds") / F.col("rows")).alias("fraud_rate"), "first_time", "last_time",
        )
        .orderBy(order)
    )


def label_codes(features: DataFrame, text_features: list[str] = L.TEXT_FEATURES) -> DataFrame:
    """``feature, value, code``: 0-based rank of each distinct value by code point; null last."""
    parts = None
    for f in text_features:
        p = features.select(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")).distinct()
        parts = p if parts is None else parts.unionByName(p)
    # One row per distinct value of a text feature: a small table.
    w = Window.partitionBy("feature").orderBy(F.col("value").asc_nulls_last())
    return parts.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights from training rows and the boosting positive weight from fit rows."""
    train = split.filter(F.col("is_test") == 0)
    per = train.groupBy(F.col("is_fraud").alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = train.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    fit = split.filter(F.col("is_fit") == 1).agg(
        F.count_if(F.col("is_fraud") == 0).alias("neg"), F.count_if(F.col("is_fraud") == 1).alias("pos")
    )
    pos_weight = fit.select(F.when(F.col("pos") > 0, F.floor(F.col("neg") / F.col("pos"))).cast("bigint").alias("w")).scalar()
    labels = split.sparkSession.createDataFrame([(0,), (1,)], "label int")
    return (
        labels.join(per, "label", "left")
        .select(
            F.col("label").cast("int"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.try_divide(total.cast("double"), F.col("rows") * 2.0).alias("balanced_weight"),
            pos_weight.alias("pos_weight"),
        )
        .orderBy("label")
    )


def explanation_sample_of(split: DataFrame, n_legit: int = 3000, seed: int = L.SEED) -> DataFrame:
    """Every test fraud plus ``min(n_legit, legit test rows)`` legitimate test rows drawn at random.

    The draw ranks legitimate rows by a keyed hash of ``trans_num`` and the
    seed, which is a uniform random permutation that does not depend on
    partitioning. Only the ``n_legit`` smallest ranks are kept (a top-k, done
    with a partial limit per task before one small final sort).
    """
    test = split.filter(F.col("is_test") == 1)
    n_train = split.filter(F.col("is_test") == 0).agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    test = test.withColumn("test_position", (F.col("time_position") - n_train).cast("bigint"))
    frauds = test.filter(F.col("is_fraud") == 1)
    legit = test.filter(F.col("is_fraud") == 0).withColumn("__u", keyed_uniform("trans_num", f"sample{seed}"))
    picked = legit.orderBy("__u", "trans_num").limit(n_legit).drop("__u")
    cols = ["trans_num", "is_fraud", "test_position"]
    return frauds.select(*cols).unionByName(picked.select(*cols))
