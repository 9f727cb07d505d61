"""Star-schema construction: customer, merchant, date and alert-type dimensions and the fact.

Dimension rows carry the attributes of each natural key's first transaction.
``min_by`` over a struct picks that row inside a grouped aggregate, which is
combined partially on the map side, so a card with a large share of all rows
costs one buffer per task rather than one oversized task. Surrogate keys are
gap-free in first-seen order through ``dense_index``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.operators.clean import require_columns
from fraudlens.operators.indexing import dense_index, span_bucket
from fraudlens.sources import schemas


def first_rows(df: DataFrame, key: str, order: str, attrs: list[str]) -> DataFrame:
    """Per ``key``: the ``attrs`` of the row with the lowest ``order``, and that order value."""
    picked = F.min_by(F.struct(*[F.col(a) for a in attrs]), F.col(order))
    return df.groupBy(key).agg(F.min(order).alias("__first"), picked.alias("__row")).select(
        key, "__first", *[F.col("__row")[a].alias(a) for a in attrs]
    )


def _first_bucket(features: DataFrame) -> Column:
    bounds = features.agg(F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi"))
    return span_bucket("__first", bounds)


def dim_customer(features: DataFrame) -> DataFrame:
    attrs = ["age_group", "gender", "province_code", "city_ca", "postal_code"]
    require_columns(features, ["cc_num_masked", "transaction_id", *attrs], "dim_customer")
    firsts = first_rows(features, "cc_num_masked", "transaction_id", attrs)
    keyed = dense_index(firsts, ["__first"], _first_bucket(features), "customer_key", start=1)
    return keyed.select(
        "customer_key", "cc_num_masked", *attrs, F.lit("credit").alias("account_type")
    )


def dim_merchant(features: DataFrame) -> DataFrame:
    attrs = ["category", "province_code", "city_ca"]
    require_columns(features, ["merchant_ca", "transaction_id", *attrs], "dim_merchant")
    firsts = first_rows(features.filter(F.col("merchant_ca").isNotNull()), "merchant_ca", "transaction_id", attrs)
    keyed = dense_index(firsts, ["__first"], _first_bucket(features), "merchant_key", start=1)
    return keyed.select(
        "merchant_key",
        "merchant_ca",
        *attrs,
        F.when(F.col("category").isin(L.HIGH_RISK_CATEGORIES), 1).otherwise(0).cast("int").alias("is_high_risk_category"),
    )


def dim_date(spark: SparkSession, start: str = L.DATE_START, end: str = L.DATE_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("d")
    )
    holiday = None
    for m, d in L.HOLIDAYS_CA:
        cond = (F.month("d") == m) & (F.dayofmonth("d") == d)
        holiday = cond if holiday is None else holiday | cond
    return days.select(
        F.date_format("d", "yyyyMMdd").cast("int").alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").alias("year"),
        F.quarter("d").alias("quarter"),
        F.month("d").alias("month_num"),
        C.month_name("d").alias("month_name"),
        F.weekofyear("d").alias("week_of_year"),
        C.day_of_week_iso("d").alias("day_of_week"),
        C.day_name("d").alias("day_name"),
        C.is_weekend("d").cast("int").alias("is_weekend"),
        F.when(holiday, 1).otherwise(0).cast("int").alias("is_holiday_ca"),
    )


def dim_alert_type(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(L.ALERT_TYPES, schemas.DIM_ALERT_TYPE)


FACT_REQUIRED = [
    "transaction_id", "trans_num", "cc_num_masked", "merchant_ca", "trans_date_trans_time", "is_fraud",
    "fraud_type", "amount_cad", "fraud_score", "category", "transaction_hour", "is_weekend", "amount_zscore",
    "risk_tier",
]


def fact_transaction(features: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """One fact row per transaction with its customer, merchant, date and alert keys.

    Key lookups are left joins: a natural key missing from its dimension
    gives a null key, which the key checks count. The merchant dimension is
    bounded by the merchant pool, the customer dimension grows with the cards;
    the planner picks broadcast or shuffle for each from its measured size.
    A measure too wide for its decimal becomes null, which the constraint
    check reports, instead of failing the whole build.
    """
    require_columns(features, FACT_REQUIRED, "fact_transaction")
    cust = customers.select("cc_num_masked", "customer_key")
    merch = merchants.select("merchant_ca", "merchant_key")
    f = features.join(cust, "cc_num_masked", "left").join(merch, "merchant_ca", "left")
    return f.select(
        (F.col("transaction_id") + 1).cast("bigint").alias("transaction_key"),
        F.col("customer_key").cast("bigint"),
        F.col("merchant_key").cast("bigint"),
        F.date_format("trans_date_trans_time", "yyyyMMdd").cast("int").alias("date_key"),
        C.alert_key("fraud_type", "is_fraud").alias("alert_key"),
        "trans_num",
        F.col("amount_cad").try_cast("decimal(10,2)").alias("amount_cad"),
        F.col("is_fraud").cast("int"),
        F.col("fraud_score").try_cast("decimal(5,2)").alias("fraud_score"),
        C.transaction_type("category").alias("transaction_type"),
        F.col("transaction_hour").cast("int"),
        F.col("is_weekend").cast("int"),
        F.col("amount_zscore").try_cast("decimal(8,4)").alias("amount_zscore"),
        F.localtimestamp().alias("created_at"),
        "risk_tier",
    )
