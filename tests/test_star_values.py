"""Reports, filters and substitutions against plain SQL over the written star and feature tables."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from fraudlens.operators import features, localize
from fraudlens.plans import dashboard, profile, reports
from fraudlens.plans.pipeline import star_for
from fraudlens.sources import tables
from tests.oracle import assert_matches

FRAUD = "FILTER (WHERE is_fraud = 1)"
# Whole numbers only, so halves are rounded up without a binary fraction in between.
RATE = f"((2 * 10000 * (count(*) {FRAUD}) + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct"
MEAN_SCORE = (
    f"((2 * (sum(CAST(round(fraud_score * 100) AS BIGINT)) {FRAUD}) + (count(*) {FRAUD}))"
    f" // nullif(2 * (count(*) {FRAUD}), 0)) / 100.0 AS avg_fraud_score"
)
LOSS = f"coalesce(sum(amount_cad) {FRAUD}, 0)"

FRAUD_BY_CATEGORY = f"""
SELECT category, count(*) AS total_transactions, count(*) {FRAUD} AS fraud_count, {LOSS} AS fraud_loss_cad, {RATE}, {MEAN_SCORE}
FROM fact_transaction JOIN (SELECT merchant_key, category FROM dim_merchant) USING (merchant_key)
GROUP BY category ORDER BY fraud_rate_pct DESC, category NULLS FIRST
"""
HIGH_RISK_CUSTOMERS = f"""
SELECT cc_num_masked, age_group, province_code, count(*) AS total_transactions, count(*) {FRAUD} AS fraud_count,
       {LOSS} AS total_fraud_loss_cad, {MEAN_SCORE}
FROM fact_transaction JOIN dim_customer USING (customer_key)
GROUP BY ALL HAVING fraud_count > 0 ORDER BY fraud_count DESC, total_fraud_loss_cad DESC, cc_num_masked LIMIT 20
"""
PROVINCE_SUMMARY = f"""
SELECT province_code, count(*) AS total_transactions, count(*) {FRAUD} AS fraud_count, {LOSS} AS fraud_loss_cad,
       avg(CAST(fraud_score AS DOUBLE)) {FRAUD} AS avg_fraud_score, {RATE}
FROM fact_transaction JOIN dim_customer USING (customer_key) JOIN dim_date USING (date_key)
WHERE full_date BETWEEN DATE '2019-03-05' AND DATE '2019-09-17'
GROUP BY province_code ORDER BY fraud_count DESC, province_code
"""
TOP_FRAUD_CITIES = f"""
SELECT city_ca, province_code, count(*) AS fraud_count, sum(amount_cad) AS fraud_loss_cad
FROM (SELECT * FROM fact_transaction WHERE is_fraud = 1) JOIN dim_customer USING (customer_key)
GROUP BY ALL ORDER BY fraud_count DESC, fraud_loss_cad DESC, city_ca, province_code LIMIT 10
"""
FIRST_PER_GROUP = """
SELECT category, merchant_ca FROM processed WHERE category IS NOT NULL AND merchant_ca IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category ORDER BY transaction_id) = 1 ORDER BY category
"""
SCORE_HISTOGRAM = f"""
SELECT (10 * b) || '-' || (10 * b + 10) AS bin, count(fraud_score) AS rows,
       100.0 * count(fraud_score) / (SELECT count(*) FROM features) AS share_pct, count(fraud_score) {FRAUD} AS frauds
FROM range(10) t(b) LEFT JOIN features ON fraud_score <= 10 * b + 10 AND (fraud_score > 10 * b OR b = 0)
GROUP BY b ORDER BY b
"""
SCORE_LABEL_CORRELATION = "SELECT corr(fraud_score, is_fraud) AS r, corr(fraud_score, is_fraud) > 0.1 AS passes FROM features"
TIER_CAPTURE = f"""
SELECT risk_tier, count(is_fraud) AS rows, 100.0 * count(is_fraud) / (SELECT count(*) FROM features) AS share_pct,
       count(*) {FRAUD} AS frauds, 100.0 * (count(*) {FRAUD}) / (SELECT sum(is_fraud) FROM features) AS fraud_share_pct,
       coalesce(100.0 * (count(*) {FRAUD}) / nullif(count(is_fraud), 0), 0) AS fraud_rate_pct
FROM (VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3)) t(risk_tier, o) LEFT JOIN features USING (risk_tier)
GROUP BY risk_tier, o ORDER BY o
"""
HIGH_TIER_PRECISION = """
SELECT count(*) AS high_rows, coalesce(sum(is_fraud), 0) AS high_frauds,
       coalesce(100.0 * sum(is_fraud) / nullif(count(*), 0), 0) AS precision_pct, count(*) // nullif(sum(is_fraud), 0) AS review_ratio
FROM features WHERE risk_tier = 'HIGH'
"""
TIER_SCORE_STATS = """
SELECT risk_tier, min(fraud_score) AS min_score, round(avg(fraud_score), 2) AS mean_score, max(fraud_score) AS max_score, count(*) AS rows
FROM features GROUP BY risk_tier ORDER BY min_score
"""
SCORE_COMPONENTS = """
WITH parts AS (
    SELECT greatest(0, least(3, amount_zscore)) / 3 * 35 AS amount,
           25 * CASE time_of_day WHEN 'Late Night' THEN 1 WHEN 'Evening' THEN 0.5 WHEN 'Morning' THEN 0.2 WHEN 'Afternoon' THEN 0.1 ELSE 0 END AS time,
           20 * least(dist_km, p99) / p99 AS distance,
           10 * CASE city_tier WHEN 'Metro' THEN 1 WHEN 'Large City' THEN 0.7 WHEN 'Mid City' THEN 0.4 ELSE 0.2 END AS city,
           10 * is_weekend AS weekend, dist_km, amount_cad
    FROM features, (SELECT quantile_cont(dist_km, 0.99) AS p99 FROM features)
), long AS (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM parts) ON COLUMNS(*) INTO NAME measure VALUE v)
SELECT measure, min(v) AS min, max(v) AS max, avg(v) AS mean FROM long GROUP BY measure
"""

CASES = [
    (reports.fraud_by_category, FRAUD_BY_CATEGORY),
    (reports.high_risk_customers, HIGH_RISK_CUSTOMERS),
    (lambda spark, folder: reports.province_summary_range(spark, folder, "2019-03-05", "2019-09-17"), PROVINCE_SUMMARY),
    (dashboard.top_fraud_cities, TOP_FRAUD_CITIES),
    (profile.first_per_group, FIRST_PER_GROUP),
    (profile.score_histogram, SCORE_HISTOGRAM),
    (profile.score_label_correlation, SCORE_LABEL_CORRELATION),
    (profile.tier_capture, TIER_CAPTURE),
    (profile.high_tier_precision, HIGH_TIER_PRECISION),
    (profile.tier_score_stats, TIER_SCORE_STATS),
]


@pytest.fixture(scope="module")
def star(spark, sf001):
    built, con = star_for(spark, sf001), duckdb.connect()
    names = ["fact_transaction", "dim_customer", "dim_merchant", "dim_date", "features", "processed"]
    for name in names:
        con.register(name, getattr(built, name).toArrow())
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[s.split("FROM")[0][:40].strip() for _, s in CASES])
def test_report_matches_sql_over_the_star(spark, sf001, star, query, sql):
    expected = star.execute(sql).fetchdf()
    assert len(expected)
    assert_matches(query(spark, sf001), expected, ordered=True)


def test_score_components(spark, sf001, star):
    found = profile.score_component_stats(spark, sf001)
    assert [r.measure for r in found.collect()] == ["amount", "time", "distance", "city", "weekend", "age", "dist_km", "amount_cad"]
    assert_matches(found.where("measure != 'age'"), star.execute(SCORE_COMPONENTS).fetchdf(), tol=1e-9)


def test_masked_cards(spark):
    row = features.mask_card(spark.createDataFrame([(4111,), (None,)], "cc_num bigint")).collect()
    assert [r.cc_num_masked for r in row] == [hashlib.sha256(b"4111").hexdigest(), None]


def test_substitutes_stay_in_their_pools_and_limits(spark, sf001):
    cities = {r.city_name for r in tables.city_pool(spark, sf001).collect()}
    names = {}
    for r in tables.merchant_pool(spark, sf001).collect():
        names.setdefault(r.category, set()).add(r.merchant_name)
    rows = [(f"t{i}", category, "ON", 10.0) for i in range(1000) for category in (sorted(filter(None, names))[0], "no such category")]
    made = spark.createDataFrame(rows, "trans_num string, category string, province_code string, amt double")
    out = localize.localize(made, tables.city_pool(spark, sf001), tables.merchant_pool(spark, sf001)).collect()
    assert {r.city_ca for r in out} <= cities
    for r in out:
        assert r.merchant_ca in names.get(r.category, {"Generic Canadian Merchant"})
        assert all(c in "ABCEGHJKLMNPRSTVWXYZ" if i % 2 == 0 else c.isdigit() for i, c in enumerate(r.postal_code)) and len(r.postal_code) == 6
    for column, radius in (("lat", 2.0), ("long", 2.0), ("merch_lat", 3.0), ("merch_long", 3.0)):
        values = [r[column] for r in out]
        assert 1.9 * radius < max(values) - min(values) <= 2 * radius
    base = spark.range(2000).select(localize.jitter(F.lit(50.0), F.col("id").cast("string"), "x", 2.0).alias("v")).agg(F.min("v"), F.max("v")).first()
    assert 48.0 <= base[0] < 48.1 and 51.9 < base[1] <= 52.0
