"""Base and risk features of each transaction.

Global statistics (amount quartiles, the 99th distance percentile) are
single-row aggregates attached as scalar subqueries. Per-card statistics are a
grouped aggregate joined back on the card: partial aggregation keeps a card
holding a large share of all rows from landing in one task, and the join back
is planned at run time (broadcast when the per-card table is small, otherwise
a shuffle join with skewed partitions split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions.expr import np_round

BASE_REQUIRED = ["trans_date_trans_time", "cc_num", "amount_cad"]


def time_features(df: DataFrame, ts: str = "trans_date_trans_time") -> DataFrame:
    return (
        df.withColumn("transaction_hour", F.hour(ts).cast("int"))
        .withColumn("transaction_day", C.day_name(ts))
        .withColumn("transaction_month", C.month_name(ts))
        .withColumn("is_weekend", C.is_weekend(ts).cast("int"))
        .withColumn("time_of_day", C.time_of_day("transaction_hour"))
    )


def mask_card(df: DataFrame, col: str = "cc_num", out: str = "cc_num_masked") -> DataFrame:
    """Lower-case hex SHA-256 of the card number's decimal text."""
    return df.withColumn(out, F.sha2(F.col(col).cast("string"), 256))


def amount_quartiles(df: DataFrame, amount: str = "amount_cad") -> DataFrame:
    """One row: exact interpolated q1 and q3 of ``amount``.

    Exact percentiles keep a count per distinct value; amounts have two
    decimals, so the distinct count is bounded by the amount range.
    """
    q = F.percentile(F.col(amount), F.array(F.lit(0.25), F.lit(0.75)))
    return df.agg(q.alias("q")).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))


def outlier_bounds(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.select(
        "q1",
        "q3",
        iqr.alias("iqr"),
        F.greatest(F.lit(0.0), F.col("q1") - F.lit(1.5) * iqr).alias("lower_bound"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper_bound"),
    )


def outlier_flag(amount: Column, lower: Column, upper: Column) -> Column:
    return F.when((amount < lower) | (amount > upper), 1).otherwise(0)


def bounds_scalar(bounds: DataFrame) -> Column:
    """Both outlier bounds as one scalar struct, so the statistics are computed once."""
    return bounds.select(F.struct("lower_bound", "upper_bound").alias("b")).scalar()


def add_outlier_flag(df: DataFrame, amount: str = "amount_cad", amounts: DataFrame | None = None) -> DataFrame:
    """Flag amounts outside the IQR bounds of ``amounts`` (default: ``df`` itself).

    Passing a narrower frame with the same amounts (for example the kept rows
    before localisation) keeps the statistics' subquery from recomputing the
    whole upstream plan.
    """
    b = bounds_scalar(outlier_bounds(amount_quartiles(amounts if amounts is not None else df, amount)))
    flag = outlier_flag(F.col(amount), b["lower_bound"], b["upper_bound"])
    return df.withColumn("is_amount_outlier", flag.cast("int"))


def base_features(df: DataFrame, amounts: DataFrame | None = None) -> DataFrame:
    """Card mask, time features, amount outlier flag and amount bin."""
    out = time_features(mask_card(df))
    out = add_outlier_flag(out, amounts=amounts)
    return out.withColumn("amount_bin", C.amount_bin("amount_cad"))


def add_age_group(df: DataFrame, dob: str = "dob") -> DataFrame:
    return df.withColumn("age_group", C.age_group(C.age_years(dob)))


def card_amount_stats(df: DataFrame, card: str = "cc_num_masked", amount: str = "amount_cad") -> DataFrame:
    """Per card: row count, mean and sample deviation of the amount."""
    return df.groupBy(card).agg(
        F.count(F.lit(1)).alias("__card_n"),
        F.avg(amount).alias("__card_mean"),
        F.stddev_samp(amount).alias("__card_sd"),
    )


def raw_zscore(amount: Column, mean: Column, sd: Column) -> Column:
    """``(amount - mean) / sd``; null when the deviation is 0 or undefined."""
    return F.when(sd.isNotNull() & (sd > 0), (amount - mean) / sd)


def add_amount_zscore(
    df: DataFrame, card: str = "cc_num_masked", amount: str = "amount_cad", keep_raw: bool = False, stats: DataFrame | None = None
) -> DataFrame:
    """Per-card z-score over the card's whole history: 0 when undefined, 4 dp, clipped to [-3, 3].

    ``stats`` are the written ``card_amount_stats`` of ``df``, if there are any. Spark
    knows their size, so it need not move all transactions to join a few cards.
    """
    joined = df.join(card_amount_stats(df, card, amount) if stats is None else stats, card, "left")
    z = raw_zscore(F.col(amount), F.col("__card_mean"), F.col("__card_sd"))
    out = joined.withColumn("__z_raw", z).withColumn(
        "amount_zscore", F.least(F.greatest(np_round(F.coalesce(F.col("__z_raw"), F.lit(0.0)), 4), F.lit(-3.0)), F.lit(3.0))
    )
    drop = ["__card_n", "__card_mean", "__card_sd"] + ([] if keep_raw else ["__z_raw"])
    return out.drop(*drop)


def add_fraud_type(df: DataFrame) -> DataFrame:
    return df.withColumn("fraud_type", C.fraud_type("category", "is_fraud"))


def distance_p99(df: DataFrame, dist: str = "dist_km") -> Column:
    """The interpolated 99th percentile of ``dist`` over all rows, as a scalar."""
    return df.agg(F.percentile(F.col(dist), F.lit(0.99)).alias("p99")).scalar()


def score_components(df: DataFrame, p99: Column) -> DataFrame:
    return (
        df.withColumn("score_amount", C.amount_component("amount_zscore"))
        .withColumn("score_time", C.time_component("time_of_day"))
        .withColumn("score_distance", C.distance_component("dist_km", p99))
        .withColumn("score_city", C.city_component("city_tier"))
        .withColumn("score_weekend", C.weekend_component("is_weekend"))
    )


SCORE_COMPONENTS = ["score_amount", "score_time", "score_distance", "score_city", "score_weekend"]


def add_fraud_score(df: DataFrame, keep_components: bool = False) -> DataFrame:
    p99 = distance_p99(df)
    out = score_components(df, p99)
    out = out.withColumn("fraud_score", C.fraud_score(*[F.col(c) for c in SCORE_COMPONENTS]))
    return out if keep_components else out.drop(*SCORE_COMPONENTS)


def add_risk_tier(df: DataFrame) -> DataFrame:
    return df.withColumn("risk_tier", C.risk_tier("fraud_score"))
