"""Model-preparation queries: chronological split, feature codes, class weights, explanation sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import lookups as L
from fraudlens.ml import prepare as MP
from fraudlens.operators.clean import dedup_keep_first
from fraudlens.plans.pipeline import star_for
from fraudlens.session import configure
from fraudlens.sources import tables


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    # row_id breaks ties as transaction_id would, so the rows need no numbering of their own.
    kept = dedup_keep_first(tables.card_txns(spark, data_dir).select("trans_num", "row_id", "trans_date_trans_time", "is_fraud"))
    return MP.assign_split(kept, tie="row_id")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, frauds, fraud rate and time range of the train, test, fit and validation periods."""
    return MP.split_summary(split_frame(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and the boosting positive-class weight."""
    return MP.class_weights(split_frame(spark, data_dir))


def label_encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the nine text model features."""
    return MP.label_codes(star_for(spark, data_dir).features)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen model features in order."""
    return spark.createDataFrame([(i + 1, f, f in L.TEXT_FEATURES) for i, f in enumerate(L.MODEL_FEATURES)], "position int, feature string, is_text boolean")


def explanation_sample(spark: SparkSession, data_dir: str, n_legit: int = 3000, seed: int = L.SEED) -> DataFrame:
    """Rows to explain: all test frauds plus a repeatable random sample of legitimate test rows."""
    return MP.explanation_sample_of(split_frame(spark, data_dir), n_legit, seed).orderBy("test_position")


CHRONOLOGICAL_SPLIT_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
kept AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS transaction_id, trans_date_trans_time AS ts, is_fraud
    FROM ranked WHERE rn_ = 1
),
pos AS (
    SELECT *, row_number() OVER (ORDER BY ts, transaction_id) - 1 AS p, count(*) OVER () AS n FROM kept
),
lab AS (
    SELECT *, CASE WHEN p >= floor(0.8 * n) THEN 'test'
                   WHEN p < floor(floor(0.8 * n) * 0.8) THEN 'fit' ELSE 'validation' END AS part
    FROM pos
),
parts AS (
    SELECT 'train' AS split, 0 AS o, * FROM lab WHERE part <> 'test'
    UNION ALL SELECT part, CASE part WHEN 'test' THEN 1 WHEN 'fit' THEN 2 ELSE 3 END, * FROM lab
)
SELECT split, count(*)::BIGINT AS rows, sum(is_fraud)::BIGINT AS frauds, sum(is_fraud) / count(*) AS fraud_rate,
       min(ts) AS first_time, max(ts) AS last_time
FROM parts GROUP BY split, o ORDER BY o
"""

CLASS_WEIGHTS_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
kept AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS transaction_id, trans_date_trans_time AS ts, is_fraud
    FROM ranked WHERE rn_ = 1
),
pos AS (
    SELECT *, row_number() OVER (ORDER BY ts, transaction_id) - 1 AS p, count(*) OVER () AS n FROM kept
),
train AS (SELECT * FROM pos WHERE p < floor(0.8 * n)),
fit AS (SELECT * FROM pos WHERE p < floor(floor(0.8 * n) * 0.8)),
pw AS (
    SELECT CASE WHEN sum(is_fraud) > 0 THEN floor(count(*) FILTER (WHERE is_fraud = 0) / sum(is_fraud)) END::BIGINT AS w FROM fit
)
SELECT l.label, count(t.is_fraud)::BIGINT AS rows,
       (SELECT count(*) FROM train) / (2.0 * count(t.is_fraud)) AS balanced_weight,
       (SELECT w FROM pw) AS pos_weight
FROM (VALUES (0), (1)) l(label) LEFT JOIN train t ON t.is_fraud = l.label
GROUP BY l.label ORDER BY l.label
"""

# Codes of the text features: each distinct value's 0-based rank by code point, null last.
LABEL_ENCODE_FEATURES_SQL = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trans_num ORDER BY row_id) AS rn_ FROM card_txns
),
k AS (
    SELECT trans_date_trans_time AS ts, amt, dob, city_pop,
           lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
           upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender,
           CASE
               WHEN state IN ('AL','AZ','CO','ID','MT','NM','OK','TX','UT','WY') THEN 'AB'
               WHEN state IN ('AK','CA','HI','NV','OR','WA') THEN 'BC'
               WHEN state IN ('AR','IA','MN','WI') THEN 'MB'
               WHEN state IN ('DE','ME','VT') THEN 'NB'
               WHEN state IN ('NH','RI','SC') THEN 'NS'
               WHEN state IN ('LA','MS') THEN 'QC'
               WHEN state IN ('KS','ND','NE','SD') THEN 'SK'
               ELSE 'ON' END AS province_code,
           round_even(amt * CAST(1.37 AS DOUBLE) * CAST(100 AS DOUBLE), 0) / CAST(100 AS DOUBLE) AS amount_cad,
           trunc((DATE '2020-12-31' - CASE WHEN regexp_matches(dob, '^\d{4}-\d{2}-\d{2}$')
                                      THEN try_strptime(dob, '%Y-%m-%d')::DATE END) / 365.25) AS age
    FROM ranked WHERE rn_ = 1
),
f AS (
    SELECT category, gender, province_code,
           CASE WHEN city_pop >= 1000000 THEN 'Metro' WHEN city_pop >= 100000 THEN 'Large City'
                WHEN city_pop >= 30000 THEN 'Mid City' ELSE 'Small Town' END AS city_tier,
           strftime(ts, '%A') AS transaction_day, strftime(ts, '%B') AS transaction_month,
           CASE WHEN hour(ts) BETWEEN 0 AND 5 THEN 'Late Night' WHEN hour(ts) BETWEEN 6 AND 11 THEN 'Morning'
                WHEN hour(ts) BETWEEN 12 AND 17 THEN 'Afternoon' ELSE 'Evening' END AS time_of_day,
           CASE WHEN amount_cad > 0 AND amount_cad <= 20 THEN '$0-20' WHEN amount_cad > 20 AND amount_cad <= 50 THEN '$20-50'
                WHEN amount_cad > 50 AND amount_cad <= 100 THEN '$50-100' WHEN amount_cad > 100 AND amount_cad <= 200 THEN '$100-200'
                WHEN amount_cad > 200 AND amount_cad <= 500 THEN '$200-500' WHEN amount_cad > 500 THEN '$500+' ELSE 'nan' END AS amount_bin,
           CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
                WHEN age > 35 AND age <= 50 THEN '36-50' WHEN age > 50 AND age <= 65 THEN '51-65'
                WHEN age > 65 AND age <= 120 THEN '65+' ELSE 'nan' END AS age_group
    FROM k
),
v AS (
    SELECT DISTINCT 'category' AS feature, category AS value FROM f
    UNION SELECT DISTINCT 'gender', gender FROM f
    UNION SELECT DISTINCT 'province_code', province_code FROM f
    UNION SELECT DISTINCT 'city_tier', city_tier FROM f
    UNION SELECT DISTINCT 'transaction_day', transaction_day FROM f
    UNION SELECT DISTINCT 'transaction_month', transaction_month FROM f
    UNION SELECT DISTINCT 'time_of_day', time_of_day FROM f
    UNION SELECT DISTINCT 'amount_bin', amount_bin FROM f
    UNION SELECT DISTINCT 'age_group', age_group FROM f
)
SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value ASC NULLS LAST) - 1)::INTEGER AS code FROM v
"""
