"""Analytical fraud reports over the star schema.

Each report is a grouped aggregate over the fact, joined to at most a few
dimensions. The date, alert and merchant dimensions are bounded (one row per
day, five rows, the merchant pool) and broadcast after a check of their
recorded row counts; the customer dimension grows with the cards, so fact
measures are rolled up per customer before that join. Money is summed as decimals; rates are exact decimals rounded
half up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.functions.expr import mean_2dp, pct_rate
from fraudlens.operators.clean import dedup_keep_first
from fraudlens.plans.pipeline import KEPT_ROWS_SQL, Star, star_for
from fraudlens.sources import tables

def is_fraud() -> Column:
    return F.col("is_fraud") == 1


def fraud_measures(amount: str = "amount_cad") -> list[Column]:
    """total_transactions, fraud_count and fraud_loss_cad (0 if no fraud)."""
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum(F.when(is_fraud(), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.coalesce(F.sum(F.when(is_fraud(), F.col(amount))), F.lit(0)).cast("decimal(38,2)").alias("fraud_loss_cad"),
    ]


def rate_col(name: str = "fraud_rate_pct") -> Column:
    return pct_rate("fraud_count", "total_transactions").alias(name)


def mean_fraud_score() -> Column:
    """Mean rule score of the frauds."""
    return mean_2dp(F.sum(F.when(is_fraud(), F.col("fraud_score"))), F.count_if(is_fraud() & F.col("fraud_score").isNotNull()))


def fact_with_customer(star: Star) -> DataFrame:
    cust = star.dim_customer.select("customer_key", "cc_num_masked", "age_group", "province_code", "city_ca")
    return star.fact_transaction.join(cust, "customer_key", "inner")


def customer_rollup(fact: DataFrame) -> DataFrame:
    """Fact measures pre-aggregated per customer before the join with the customer dimension.

    The fact has one row per transaction and the dimension one per card, so
    rolling up first shrinks the join input by the transactions per card, and
    a card with a large share of all rows becomes a single row.
    """
    fraud = is_fraud()
    return fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(fraud).alias("f"),
        F.sum(F.when(fraud, F.col("amount_cad"))).alias("loss"),
        F.sum(F.when(fraud, F.col("fraud_score"))).alias("score_sum"),
    )


def rolled_measures(rounded_score: bool | None = True) -> list[Column]:
    """The shared measures re-aggregated from ``customer_rollup`` rows."""
    out = [
        F.sum("n").cast("bigint").alias("total_transactions"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fraud_count"),
        F.coalesce(F.sum("loss"), F.lit(0)).cast("decimal(38,2)").alias("fraud_loss_cad"),
    ]
    if rounded_score is not None:
        mean = F.try_divide(F.sum("score_sum").cast("double"), F.sum("f").cast("double"))
        out.append((mean.cast("decimal(5,2)") if rounded_score else mean).alias("avg_fraud_score"))
    return out


def rollup_with_customer(star: Star, fact: DataFrame | None = None) -> DataFrame:
    cust = star.dim_customer.select("customer_key", "cc_num_masked", "age_group", "province_code", "city_ca")
    return customer_rollup(fact if fact is not None else star.fact_transaction).join(cust, "customer_key", "inner")


def fraud_by_province_of(star: Star) -> DataFrame:
    return (
        rollup_with_customer(star)
        .groupBy("province_code")
        .agg(*rolled_measures(None))
        .select("province_code", "total_transactions", "fraud_count", "fraud_loss_cad", rate_col())
        .orderBy(F.desc("fraud_count"), F.asc("province_code"))
    )


def fraud_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds, loss and rate per customer province, most frauds first."""
    return fraud_by_province_of(star_for(spark, data_dir))


def fraud_rate_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and rate per size of the cardholder's city, largest cities first."""
    kept = dedup_keep_first(tables.card_txns(spark, data_dir).select("trans_num", "row_id", "city_pop", "is_fraud"))
    tiers = F.array(*[F.lit(label) for _, label in L.CITY_TIERS], F.lit(L.SMALL_TOWN))
    return (
        kept.groupBy(C.city_tier("city_pop").alias("city_tier"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if(is_fraud()).alias("fraud_count"))
        .select("city_tier", "total_transactions", "fraud_count", rate_col())
        .orderBy(F.array_position(tiers, F.col("city_tier")))
    )


def peak_fraud_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of day: transactions, frauds, rate and share of all fraud."""
    star = star_for(spark, data_dir)
    per_hour = star.fact_transaction.groupBy("transaction_hour").agg(*fraud_measures())
    # The window runs over at most 24 aggregated rows.
    all_fraud = F.sum("fraud_count").over(Window.partitionBy())
    return per_hour.select(
        "transaction_hour",
        "total_transactions",
        "fraud_count",
        rate_col(),
        pct_rate(F.col("fraud_count"), F.when(all_fraud > 0, all_fraud)).alias("pct_of_all_fraud"),
    ).orderBy("transaction_hour")


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant-dimension category: the five measures, highest rate first."""
    star = star_for(spark, data_dir)
    merch = star.small("dim_merchant").select("merchant_key", "category")
    return (
        star.fact_transaction.join(merch, "merchant_key", "inner")
        .groupBy("category")
        .agg(*fraud_measures(), mean_fraud_score().alias("avg_fraud_score"))
        .select("category", "total_transactions", "fraud_count", "fraud_loss_cad", rate_col(), "avg_fraud_score")
        .orderBy(F.desc_nulls_last("fraud_rate_pct"), F.asc_nulls_first("category"))
    )


def high_risk_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` cards with the most frauds (then loss), with their dimension attributes."""
    star = star_for(spark, data_dir)
    return (
        rollup_with_customer(star)
        .groupBy("cc_num_masked", "age_group", "province_code")
        .agg(*rolled_measures(True))
        .filter(F.col("fraud_count") >= 1)
        .select(
            "cc_num_masked", "age_group", "province_code", "total_transactions", "fraud_count",
            F.col("fraud_loss_cad").alias("total_fraud_loss_cad"), "avg_fraud_score",
        )
        .orderBy(F.desc("fraud_count"), F.desc("total_fraud_loss_cad"), F.asc("cc_num_masked"))
        .limit(n)
    )


def fact_with_date(star: Star) -> DataFrame:
    return star.fact_transaction.join(star.small("dim_date"), "date_key", "inner")


def monthly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month in the date dimension: transactions, frauds, loss and rate."""
    star = star_for(spark, data_dir)
    return (
        fact_with_date(star)
        .groupBy("year", "month_num", "month_name")
        .agg(*fraud_measures())
        .select("year", "month_num", "month_name", "total_transactions", "fraud_count", "fraud_loss_cad", rate_col())
        .orderBy("year", "month_num")
    )


def province_summary_range_of(star: Star, start_date: str, end_date: str) -> DataFrame:
    dates = star.small("dim_date").filter(F.col("full_date").between(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date))))
    rows = star.fact_transaction.join(dates.select("date_key"), "date_key", "inner")
    return (
        rollup_with_customer(star, rows)
        .groupBy("province_code")
        .agg(*rolled_measures(False))
        .select("province_code", "total_transactions", "fraud_count", "fraud_loss_cad", "avg_fraud_score", rate_col())
        .orderBy(F.desc("fraud_count"), F.asc("province_code"))
    )


def province_summary_range(
    spark: SparkSession, data_dir: str, start_date: str = "2019-01-01", end_date: str = "2020-06-21"
) -> DataFrame:
    """Province summary for an inclusive date range, with the unrounded mean fraud score."""
    return province_summary_range_of(star_for(spark, data_dir), start_date, end_date)


def fraud_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: transactions, frauds and fraud percentage of the fact."""
    fact = star_for(spark, data_dir).fact_transaction
    return fact.agg(*fraud_measures()[:2]).select(
        "total_transactions", "fraud_count", pct_rate("fraud_count", "total_transactions").alias("fraud_pct")
    )


def transaction_detail(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``n`` denormalised transactions across the five-table star (smoke check)."""
    star = star_for(spark, data_dir)
    cust = star.dim_customer.select("customer_key", "age_group", F.col("province_code").alias("customer_province"))
    merch = star.small("dim_merchant").select("merchant_key", "merchant_ca", "category")
    dates = star.small("dim_date").select("date_key", "full_date")
    alerts = star.small("dim_alert_type").select("alert_key", "fraud_label")
    return (
        star.fact_transaction.join(cust, "customer_key", "inner")
        .join(merch, "merchant_key", "inner")
        .join(dates, "date_key", "inner")
        .join(alerts, "alert_key", "left")
        .select(
            "transaction_key", "trans_num", "age_group", "customer_province", "merchant_ca", "category",
            "full_date", "fraud_label", "amount_cad", "is_fraud", "fraud_score",
        )
        .orderBy("transaction_key")
        .limit(n)
        .drop("transaction_key")
    )


def fraud_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per substituted merchant: frauds, loss and rate, largest loss first."""
    star = star_for(spark, data_dir)
    merch = star.small("dim_merchant").select("merchant_key", "merchant_ca", "category", "is_high_risk_category")
    return (
        star.fact_transaction.join(merch, "merchant_key", "inner")
        .groupBy("merchant_ca", "category", "is_high_risk_category")
        .agg(*fraud_measures())
        .select("merchant_ca", "category", "is_high_risk_category", "total_transactions", "fraud_count", "fraud_loss_cad", rate_col())
        .orderBy(F.desc("fraud_loss_cad"), F.asc("merchant_ca"))
    )


# DuckDB statements stating what the fixed reports return, over the raw tables.
# Rates use integer arithmetic for exact half-up rounding: floor((20000 f + n) / 2n) / 100.

_MEASURES_SQL = """
    count(*)::BIGINT AS total_transactions,
    sum(is_fraud)::BIGINT AS fraud_count,
    coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(amount_cad AS DECIMAL(10,2)) END), 0)::DECIMAL(38,2) AS fraud_loss_cad,
    ((20000 * sum(is_fraud) + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct
"""

FRAUD_BY_PROVINCE_SQL = KEPT_ROWS_SQL + f"""
SELECT card_province AS province_code, {_MEASURES_SQL}
FROM txn JOIN card_first USING (cc_num)
GROUP BY card_province
ORDER BY fraud_count DESC, province_code
"""

PEAK_FRAUD_HOURS_SQL = KEPT_ROWS_SQL + """
, per_hour AS (
    SELECT transaction_hour, count(*)::BIGINT AS n, sum(is_fraud)::BIGINT AS f FROM txn GROUP BY transaction_hour
)
SELECT transaction_hour, n AS total_transactions, f AS fraud_count,
       ((20000 * f + n) // (2 * n)) / 100.0 AS fraud_rate_pct,
       CASE WHEN sum(f) OVER () > 0 THEN ((20000 * f + sum(f) OVER ()) // (2 * sum(f) OVER ())) / 100.0 END AS pct_of_all_fraud
FROM per_hour ORDER BY transaction_hour
"""

MONTHLY_FRAUD_TREND_SQL = KEPT_ROWS_SQL + f"""
SELECT year(event_date) AS year, month(event_date) AS month_num, strftime(event_date, '%B') AS month_name, {_MEASURES_SQL}
FROM txn
WHERE event_date BETWEEN DATE '2019-01-01' AND DATE '2020-06-21'
GROUP BY 1, 2, 3
ORDER BY year, month_num
"""

FRAUD_TOTALS_SQL = KEPT_ROWS_SQL + """
SELECT count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_count,
       ((20000 * sum(is_fraud) + count(*)) // (2 * count(*))) / 100.0 AS fraud_pct
FROM txn
"""

FRAUD_RATE_BY_CITY_TIER_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
per AS (
    SELECT CASE WHEN city_pop >= 1000000 THEN 0 WHEN city_pop >= 100000 THEN 1 WHEN city_pop >= 30000 THEN 2 ELSE 3 END AS o,
           count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f
    FROM ranked WHERE rn_ = 1 GROUP BY o
)
SELECT ['Metro', 'Large City', 'Mid City', 'Small Town'][o + 1] AS city_tier, n AS total_transactions, f AS fraud_count,
       (((20000 * f + n) // (2 * n)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct
FROM per ORDER BY o
"""
