"""Profiling aggregations against DuckDB statements, plus laws for approximate ones."""

from __future__ import annotations

import pytest

from fraudlens.plans import profile as P
from tests.oracle import assert_matches, duck

CASES = [
    (P.dataset_profile, P.DATASET_PROFILE_SQL, False),
    (P.distinct_counts, P.DISTINCT_COUNTS_SQL, False),
    (P.value_counts, P.VALUE_COUNTS_SQL, True),
    (P.crosstab, P.CROSSTAB_SQL, False),
    (P.fraud_rate_by_age, P.FRAUD_RATE_BY_AGE_SQL, False),
    (P.class_separation, P.CLASS_SEPARATION_SQL, False),
    (P.zscore_histogram, P.ZSCORE_HISTOGRAM_SQL, True),
    (P.describe_numeric, P.DESCRIBE_NUMERIC_SQL, True),
    (P.outlier_capture, P.OUTLIER_CAPTURE_SQL, False),
    (P.fraud_type_by_category, P.FRAUD_TYPE_BY_CATEGORY_SQL, True),
    (P.class_imbalance, P.CLASS_IMBALANCE_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, sf001, query, sql, ordered):
    assert_matches(query(spark, sf001), duck(sf001, sql), ordered=ordered, tol=1e-9)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = P.distinct_counts(spark, sf001).collect()[0]
    approx = P.approx_distinct_counts(spark, sf001).collect()[0]
    for c in ("cards", "merchants"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_quartiles_rank_error(spark, sf001):
    from fraudlens.plans.pipeline import star_for

    amounts = sorted(r[0] for r in star_for(spark, sf001).processed.select("amount_cad").collect())
    n = len(amounts)
    got = P.approx_amount_quartiles(spark, sf001).collect()[0]
    prev = None
    for name, f in (("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("p99", 0.99)):
        v = got[name]
        ks = [k + 1 for k, a in enumerate(amounts) if a == v]
        assert any(abs(k / n - f) <= 0.01 for k in ks), name
        assert prev is None or v >= prev
        prev = v


def test_column_audit_shape(spark, sf001):
    rows = P.column_audit(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(1, 24))
    exp = duck(sf001, "SELECT " + ", ".join(f"count(*) - count({r['column_name']}) AS \"{r['column_name']}\"" for r in rows) + " FROM card_txns")
    for r in rows:
        assert r["null_count"] == exp[r["column_name"]][0]
    assert rows[0]["column_name"] == "row_id" and rows[0]["data_type"] == "bigint"
