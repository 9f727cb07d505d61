"""Dashboard datasets: headline tiles, fraud by type, heat map, rolling trend, cities and map.

All are aggregates over the star. The date dimension (one row per day) and the
alert dimension (five rows) are bounded and broadcast; the rolling window runs
over the daily aggregate, one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions.expr import pct_rate
from fraudlens.plans.pipeline import KEPT_ROWS_SQL, star_for
from fraudlens.plans.reports import fraud_by_province_of, fraud_measures, is_fraud, rate_col, rollup_with_customer


def event_date(date_key: str = "date_key") -> F.Column:
    return F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: transactions, frauds, fraud percentage, loss, date range and province count."""
    star = star_for(spark, data_dir)
    totals = star.fact_transaction.agg(
        *fraud_measures(), F.min(event_date()).alias("first_date"), F.max(event_date()).alias("last_date")
    )
    # Provinces of the cards that have fact rows: the customer dimension joined to the distinct customer keys.
    keys = star.fact_transaction.select("customer_key").distinct()
    provinces = keys.join(star.dim_customer.select("customer_key", "province_code"), "customer_key", "inner").agg(
        F.count_distinct("province_code").alias("p")
    )
    return totals.withColumn("provinces", provinces.select("p").scalar()).select(
        "total_transactions", "fraud_count", pct_rate("fraud_count", "total_transactions").alias("fraud_pct"),
        "fraud_loss_cad", "first_date", "last_date", "provinces",
    )


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alert type with at least one fraud: count, loss and share of all fraud."""
    star = star_for(spark, data_dir)
    frauds = star.fact_transaction.filter(is_fraud())
    alerts = star.small("dim_alert_type").select("alert_key", "fraud_label", "severity")
    per = frauds.join(alerts, "alert_key", "inner").groupBy("alert_key", "fraud_label", "severity").agg(
        F.count(F.lit(1)).alias("fraud_count"), F.sum("amount_cad").cast("decimal(38,2)").alias("fraud_loss_cad")
    )
    # At most five rows: the window spans alert types, not transactions.
    total = F.sum("fraud_count").over(Window.partitionBy())
    return per.select(
        F.col("alert_key").cast("bigint"), "fraud_label", "severity", F.col("fraud_count").cast("bigint"), "fraud_loss_cad",
        pct_rate(F.col("fraud_count"), total).alias("share_pct"),
    ).orderBy(F.desc("fraud_count"), "alert_key")


def day_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and rate per (weekday Monday=1..7, hour)."""
    fact = star_for(spark, data_dir).fact_transaction
    return (
        fact.groupBy(C.day_of_week_iso(event_date()).alias("day_of_week"), "transaction_hour")
        .agg(*fraud_measures()[:2])
        .select("day_of_week", "transaction_hour", "total_transactions", "fraud_count", rate_col())
        .orderBy("day_of_week", "transaction_hour")
    )


def rolling_30d_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Daily fraud count and loss with trailing ``days``-day totals, every calendar day included."""
    star = star_for(spark, data_dir)
    daily = star.fact_transaction.filter(is_fraud()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("fraud_count"), F.sum("amount_cad").alias("fraud_loss_cad")
    )
    cal = star.dim_date.select("date_key", "full_date").join(daily, "date_key", "left").select(
        "full_date",
        F.coalesce("fraud_count", F.lit(0)).cast("bigint").alias("fraud_count"),
        F.coalesce("fraud_loss_cad", F.lit(0)).cast("decimal(38,2)").alias("fraud_loss_cad"),
    )
    # One row per calendar day of the date dimension: a bounded window.
    w = Window.orderBy(F.unix_date("full_date")).rangeBetween(-(days - 1), 0)
    return cal.select(
        "full_date", "fraud_count", "fraud_loss_cad",
        F.sum("fraud_count").over(w).cast("bigint").alias("fraud_count_30d"),
        F.sum("fraud_loss_cad").over(w).cast("decimal(38,2)").alias("fraud_loss_30d"),
    ).orderBy("full_date")


def top_fraud_cities(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customer cities with the most frauds (then loss)."""
    star = star_for(spark, data_dir)
    rows = rollup_with_customer(star, star.fact_transaction.filter(is_fraud()))
    return (
        rows.groupBy("city_ca", "province_code")
        .agg(F.sum("f").cast("bigint").alias("fraud_count"), F.sum("loss").cast("decimal(38,2)").alias("fraud_loss_cad"))
        .orderBy(F.desc("fraud_count"), F.desc("fraud_loss_cad"), "city_ca", "province_code")
        .limit(n)
    )


def province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province summary with each province's map centroid."""
    lat, lon = C.province_centroid("province_code")
    return fraud_by_province_of(star_for(spark, data_dir)).select(
        "*", lat.alias("centroid_lat"), lon.alias("centroid_long")
    )


EXECUTIVE_KPIS_SQL = KEPT_ROWS_SQL + """
SELECT count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_count,
       ((20000 * sum(is_fraud) + count(*)) // (2 * count(*))) / 100.0 AS fraud_pct,
       coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(amount_cad AS DECIMAL(10,2)) END), 0)::DECIMAL(38,2) AS fraud_loss_cad,
       min(event_date) AS first_date, max(event_date) AS last_date,
       count(DISTINCT card_province)::BIGINT AS provinces
FROM txn JOIN card_first USING (cc_num)
"""

FRAUD_BY_TYPE_SQL = KEPT_ROWS_SQL + """
, typed AS (
    SELECT amount_cad, CASE
        WHEN category IN ('shopping_net','misc_net','grocery_net') THEN 1
        WHEN category IN ('grocery_pos','gas_transport','misc_pos') THEN 2
        WHEN category IN ('shopping_pos','food_dining','entertainment','kids_pets') THEN 3
        WHEN category IN ('home','travel','health_fitness','personal_care') THEN 4
        ELSE 5 END AS alert_key
    FROM txn WHERE is_fraud = 1
),
labels AS (
    SELECT * FROM (VALUES (1, 'Card Not Present', 'HIGH'), (2, 'ATM Skimming', 'CRITICAL'), (3, 'Identity Theft', 'HIGH'),
                          (4, 'Account Takeover', 'CRITICAL'), (5, 'Other Fraud', 'MEDIUM')) t(alert_key, fraud_label, severity)
),
per AS (
    SELECT alert_key, count(*)::BIGINT AS fraud_count, sum(CAST(amount_cad AS DECIMAL(10,2)))::DECIMAL(38,2) AS fraud_loss_cad
    FROM typed GROUP BY alert_key
)
SELECT alert_key::BIGINT AS alert_key, fraud_label, severity, fraud_count, fraud_loss_cad,
       ((20000 * fraud_count + sum(fraud_count) OVER ()) // (2 * sum(fraud_count) OVER ())) / 100.0 AS share_pct
FROM per JOIN labels USING (alert_key)
ORDER BY fraud_count DESC, alert_key
"""

DAY_HOUR_HEATMAP_SQL = KEPT_ROWS_SQL + """
SELECT isodow(event_date) AS day_of_week, transaction_hour, count(*)::BIGINT AS total_transactions,
       sum(is_fraud)::BIGINT AS fraud_count,
       ((20000 * sum(is_fraud) + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct
FROM txn GROUP BY 1, 2 ORDER BY 1, 2
"""

ROLLING_30D_TREND_SQL = KEPT_ROWS_SQL + """
, cal AS (
    SELECT CAST(d AS DATE) AS full_date FROM generate_series(DATE '2019-01-01', DATE '2020-06-21', INTERVAL 1 DAY) t(d)
),
daily AS (
    SELECT event_date AS full_date, count(*) AS fraud_count, sum(CAST(amount_cad AS DECIMAL(10,2))) AS fraud_loss_cad
    FROM txn WHERE is_fraud = 1 GROUP BY event_date
),
j AS (
    SELECT full_date, coalesce(fraud_count, 0)::BIGINT AS fraud_count,
           coalesce(fraud_loss_cad, 0)::DECIMAL(38,2) AS fraud_loss_cad
    FROM cal LEFT JOIN daily USING (full_date)
)
SELECT full_date, fraud_count, fraud_loss_cad,
       sum(fraud_count) OVER (ORDER BY full_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)::BIGINT AS fraud_count_30d,
       sum(fraud_loss_cad) OVER (ORDER BY full_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)::DECIMAL(38,2) AS fraud_loss_30d
FROM j ORDER BY full_date
"""

PROVINCE_MAP_SQL = KEPT_ROWS_SQL + """
, per AS (
    SELECT card_province AS province_code, count(*)::BIGINT AS total_transactions, sum(is_fraud)::BIGINT AS fraud_count,
           coalesce(sum(CASE WHEN is_fraud = 1 THEN CAST(amount_cad AS DECIMAL(10,2)) END), 0)::DECIMAL(38,2) AS fraud_loss_cad,
           ((20000 * sum(is_fraud) + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct
    FROM txn JOIN card_first USING (cc_num) GROUP BY card_province
),
c AS (
    SELECT * FROM (VALUES ('AB', 55.001251, -115.002136), ('BC', 55.001251, -125.002441), ('MB', 55.001251, -97.001038),
                          ('NB', 46.500283, -66.750183), ('NS', 45.196040, -63.165379), ('ON', 50.000678, -86.000977),
                          ('QC', 52.476089, -71.825867), ('SK', 55.532126, -106.141224), ('NL', 53.821733, -61.229553),
                          ('PE', 46.335551, -63.146668)) t(province_code, centroid_lat, centroid_long)
)
SELECT per.*, coalesce(c.centroid_lat, 50.0)::DOUBLE AS centroid_lat, coalesce(c.centroid_long, -95.0)::DOUBLE AS centroid_long
FROM per LEFT JOIN c USING (province_code)
ORDER BY fraud_count DESC, province_code
"""
