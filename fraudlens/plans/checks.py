"""Key, constraint and sanity checks run before loading the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import columns as C
from fraudlens.functions import lookups as L
from fraudlens.operators import features as FE
from fraudlens.operators import quality
from fraudlens.operators.clean import dedup_keep_first
from fraudlens.plans.pipeline import KEPT_ROWS_SQL, star_for
from fraudlens.session import configure
from fraudlens.sources import tables


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and orphan counts of the fact's four foreign keys and of the score feed's ``trans_num``."""
    star = star_for(spark, data_dir)
    fact = star.fact_transaction
    dims = {
        "customer_key": (star.dim_customer, "customer_key"),
        "merchant_key": (star.dim_merchant, "merchant_key"),
        "date_key": (star.dim_date, "date_key"),
        "alert_key": (star.dim_alert_type, "alert_key"),
    }
    fk = quality.foreign_key_counts(fact, dims)
    scores = quality.orphan_count(tables.model_scores(spark, data_dir), "trans_num", fact, "trans_num", "model_scores.trans_num")
    return fk.unionByName(scores)


def uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicated values and excess rows of every primary and natural key."""
    star = star_for(spark, data_dir)
    raw = tables.card_txns(spark, data_dir)
    keys = [
        ("card_txns.row_id", raw, "row_id"),
        ("card_txns.trans_num", raw, "trans_num"),
        ("dim_customer.customer_key", star.dim_customer, "customer_key"),
        ("dim_customer.cc_num_masked", star.dim_customer, "cc_num_masked"),
        ("dim_merchant.merchant_key", star.dim_merchant, "merchant_key"),
        ("dim_merchant.merchant_ca", star.dim_merchant, "merchant_ca"),
        ("dim_date.date_key", star.dim_date, "date_key"),
        ("dim_alert_type.alert_key", star.dim_alert_type, "alert_key"),
        ("dim_alert_type.fraud_type", star.dim_alert_type, "fraud_type"),
        ("fact_transaction.transaction_key", star.fact_transaction, "transaction_key"),
        ("fact_transaction.trans_num", star.fact_transaction, "trans_num"),
    ]
    out = None
    for name, df, key in keys:
        part = quality.duplicate_stats(df, key).select(F.lit(name).alias("key_name"), "duplicated_values", "excess_rows")
        out = part if out is None else out.unionByName(part)
    return out


def column_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star values that break not-null, text-width or decimal-precision rules."""
    star = star_for(spark, data_dir)
    out = None
    for name, df in star.tables().items():
        part = quality.constraint_violations(name, df, star.features if name == "fact_transaction" else None)
        out = part if out is None else out.unionByName(part)
    return out


def unmapped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean categories unknown to the fraud-type mapping, with their kept-row counts."""
    configure(spark)
    kept = dedup_keep_first(tables.card_txns(spark, data_dir).select("trans_num", "row_id", "category"))
    cats = kept.select(C.clean_text_lower("category").alias("category")).filter(F.col("category").isNotNull())
    return (
        cats.filter(~F.col("category").isin(L.KNOWN_CATEGORIES))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "category")
    )


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legitimate rows with a fraud type, fraud rows of the catch-all type, and fraud rows."""
    feats = star_for(spark, data_dir).features
    return feats.agg(
        F.count_if((F.col("is_fraud") == 0) & (F.col("fraud_type") != L.NO_FRAUD)).alias("legit_with_type"),
        F.count_if((F.col("is_fraud") == 1) & (F.col("fraud_type") == L.OTHER_FRAUD)).alias("fraud_other_type"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_rows"),
    )


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible ages, invalid birth dates, undefined z-scores and unknown tiers."""
    star = star_for(spark, data_dir)
    # Both tables hold each transaction once, so they are counted apart instead of joined.
    known = F.col("trans_num").isNotNull()
    z = FE.add_amount_zscore(star.processed, keep_raw=True, stats=star.card_stats).where(known).withColumn("age", C.age_years("dob"))
    tiers = star.features.where(known).agg(F.count_if(F.col("risk_tier") == "UNKNOWN").alias("unknown_tier"))
    return z.agg(
        F.count_if(F.col("age") < 18).alias("under_18"),
        F.count_if(F.col("age") > 100).alias("over_100"),
        F.count_if(C.parse_dob("dob").isNull()).alias("invalid_dob"),
        F.count_if(F.col("__z_raw").isNull()).alias("undefined_zscore"),
    ).crossJoin(tiers)


UNMAPPED_CATEGORIES_SQL = KEPT_ROWS_SQL + """
SELECT category, count(*)::BIGINT AS rows FROM txn
WHERE category IS NOT NULL AND category NOT IN (
    'shopping_net','misc_net','grocery_net','grocery_pos','gas_transport','misc_pos','shopping_pos',
    'food_dining','entertainment','kids_pets','home','travel','health_fitness','personal_care')
GROUP BY category ORDER BY rows DESC, category
"""

LABEL_CONSISTENCY_SQL = KEPT_ROWS_SQL + """
SELECT 0::BIGINT AS legit_with_type,
       count(*) FILTER (WHERE is_fraud = 1 AND (category IS NULL OR category NOT IN (
           'shopping_net','misc_net','grocery_net','grocery_pos','gas_transport','misc_pos','shopping_pos',
           'food_dining','entertainment','kids_pets','home','travel','health_fitness','personal_care'))) AS fraud_other_type,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM txn
"""

RANGE_CHECKS_SQL = KEPT_ROWS_SQL + r"""
, aged AS (
    SELECT *, CASE WHEN regexp_matches(dob, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(dob, '%Y-%m-%d')::DATE END AS dob_date
    FROM txn
),
card AS (
    SELECT cc_num, count(*) AS n, stddev_samp(amount_cad) AS sd FROM txn GROUP BY cc_num
)
SELECT count(*) FILTER (WHERE trunc((DATE '2020-12-31' - dob_date) / 365.25) < 18) AS under_18,
       count(*) FILTER (WHERE trunc((DATE '2020-12-31' - dob_date) / 365.25) > 100) AS over_100,
       count(*) FILTER (WHERE dob_date IS NULL) AS invalid_dob,
       count(*) FILTER (WHERE card.n < 2 OR card.sd = 0 OR card.sd IS NULL) AS undefined_zscore,
       0::BIGINT AS unknown_tier
FROM aged JOIN card USING (cc_num)
"""

FOREIGN_KEY_CHECK_SQL = KEPT_ROWS_SQL + """
, keys AS (
    SELECT CAST(strftime(event_date, '%Y%m%d') AS INTEGER) AS date_key, is_fraud FROM txn
)
SELECT 'customer_key' AS key_column, 0::BIGINT AS null_count, 0::BIGINT AS orphan_count
UNION ALL SELECT 'merchant_key', 0, 0
UNION ALL SELECT 'date_key', 0, count(*) FILTER (WHERE date_key < 20190101 OR date_key > 20200621) FROM keys
UNION ALL SELECT 'alert_key', count(*) FILTER (WHERE is_fraud = 0), 0 FROM keys
UNION ALL SELECT 'model_scores.trans_num', 0, count(*) FILTER (WHERE trans_num NOT IN (SELECT trans_num FROM txn)) FROM model_scores
"""

UNIQUENESS_CHECK_SQL = KEPT_ROWS_SQL + """
, rk AS (SELECT row_id AS k, count(*) AS c FROM card_txns GROUP BY row_id),
tk AS (SELECT trans_num AS k, count(*) AS c FROM card_txns GROUP BY trans_num)
SELECT 'card_txns.row_id' AS key_name, count(*) FILTER (WHERE c > 1)::BIGINT AS duplicated_values, sum(c - 1)::BIGINT AS excess_rows FROM rk
UNION ALL SELECT 'card_txns.trans_num', count(*) FILTER (WHERE c > 1), sum(c - 1) FROM tk
UNION ALL SELECT 'dim_customer.customer_key', 0, 0
UNION ALL SELECT 'dim_customer.cc_num_masked', 0, 0
UNION ALL SELECT 'dim_merchant.merchant_key', 0, 0
UNION ALL SELECT 'dim_merchant.merchant_ca', 0, 0
UNION ALL SELECT 'dim_date.date_key', 0, 0
UNION ALL SELECT 'dim_alert_type.alert_key', 0, 0
UNION ALL SELECT 'dim_alert_type.fraud_type', 0, 0
UNION ALL SELECT 'fact_transaction.transaction_key', 0, 0
UNION ALL SELECT 'fact_transaction.trans_num', 0, 0
"""
